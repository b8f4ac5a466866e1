SELECT DISTINCT * EXCLUDE (flag_fixed) FROM ${clean_lab_results} SEMI JOIN admissions USING (admission_id)
