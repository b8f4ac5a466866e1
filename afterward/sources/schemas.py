"""Input table schemas. If a table has a primary key, it is the first column."""

from collections.abc import Mapping

type Schema = Mapping[str, str]

HOSPITAL_SCHEMAS: dict[str, Schema] = {
    "patients": {
        "patient_id": "bigint",
        "age": "int",
        "gender": "string",
        "insurance_type": "string",
        "zip_code": "string",
        "created_date": "timestamp",
    },
    "admissions": {
        "admission_id": "bigint",
        "patient_id": "bigint",
        "admission_date": "date",
        "discharge_date": "date",
        "length_of_stay": "int",
        "admission_type": "string",
        "discharge_disposition": "string",
        "created_date": "timestamp",
    },
    "diagnoses": {
        "diagnosis_id": "bigint",
        "admission_id": "bigint",
        "icd_code": "string",
        "diagnosis_description": "string",
        "primary_diagnosis": "boolean",
        "created_date": "timestamp",
    },
    "lab_results": {
        "lab_id": "bigint",
        "admission_id": "bigint",
        "test_name": "string",
        "test_value": "double",
        "test_unit": "string",
        "test_date": "date",
        "reference_range_low": "double",
        "reference_range_high": "double",
        "abnormal_flag": "string",
        "created_date": "timestamp",
    },
    "medications": {
        "medication_id": "bigint",
        "admission_id": "bigint",
        "medication_name": "string",
        "dosage": "string",
        "frequency": "string",
        "start_date": "date",
        "end_date": "date",
        "created_date": "timestamp",
    },
    "stay_procedures": {
        "procedure_id": "bigint",
        "admission_id": "bigint",
        "procedure_code": "string",
        "procedure_description": "string",
        "procedure_date": "date",
        "created_date": "timestamp",
    },
    "readmissions": {
        "readmission_id": "bigint",
        "original_admission_id": "bigint",
        "readmission_date": "date",
        "days_between": "int",
        "readmission_admission_id": "bigint",
        "created_date": "timestamp",
    },
}

# The foreign key that references the stay in each child table of admissions.
STAY_FOREIGN_KEYS = {
    "diagnoses": "admission_id",
    "lab_results": "admission_id",
    "medications": "admission_id",
    "stay_procedures": "admission_id",
    "readmissions": "original_admission_id",
}

# The thirteen fields shared by flat encounter records and scoring forms.
FORM_FIELDS: Schema = {
    "age": "int",
    "gender": "string",
    "time_in_hospital": "int",
    "num_lab_procedures": "int",
    "num_medications": "int",
    "number_diagnoses": "int",
    "num_procedures": "int",
    "admission_type_id": "int",
    "discharge_disposition_id": "int",
    "race": "string",
    "a1cresult": "string",
    "insulin": "string",
    "med_change": "string",
}
NUMERIC_FIELDS = tuple(name for name, dtype in FORM_FIELDS.items() if dtype == "int")
TEXT_FIELDS = tuple(name for name, dtype in FORM_FIELDS.items() if dtype == "string")
# The numeric fields that are quantities rather than category codes.
MEASURES = tuple(name for name in NUMERIC_FIELDS if not name.endswith("_id"))

SCHEMAS: dict[str, Schema] = {
    **HOSPITAL_SCHEMAS,
    "encounters": {"patient_id": "bigint", **FORM_FIELDS, "readmitted": "int"},
    "raw_encounters": {
        "patient_id": "bigint",
        "age": "string",
        "gender": "string",
        "race": "string",
        "admission_type_id": "int",
        "discharge_disposition_id": "int",
        "admission_source_id": "int",
        "time_in_hospital": "int",
        "num_lab_procedures": "int",
        "num_procedures": "int",
        "num_medications": "int",
        "number_outpatient": "int",
        "number_emergency": "int",
        "number_inpatient": "int",
        "number_diagnoses": "int",
        "max_glu_serum": "string",
        "a1cresult": "string",
        "med_change": "string",
        "diabetesmed": "string",
        "readmitted": "string",
    },
    "form_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        **FORM_FIELDS,
    },
    "api_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "request_body": "string",
    },
    "model_weights": {
        "model_name": "string",
        "feature": "string",
        "weight": "decimal(9,6)",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def get_primary_key(table_name: str) -> str:
    """Return the name of the table's primary key column."""
    return next(iter(SCHEMAS[table_name]))
