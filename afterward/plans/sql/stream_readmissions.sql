SELECT * FROM ${derive_readmissions}
