SELECT
    patient_id, age, time_in_hospital, num_lab_procedures, num_medications, number_diagnoses, num_procedures,
    age::BIGINT * age AS age_x_age,
    age::BIGINT * time_in_hospital AS age_x_time_in_hospital,
    age::BIGINT * num_lab_procedures AS age_x_num_lab_procedures,
    age::BIGINT * num_medications AS age_x_num_medications,
    age::BIGINT * number_diagnoses AS age_x_number_diagnoses,
    age::BIGINT * num_procedures AS age_x_num_procedures,
    time_in_hospital::BIGINT * time_in_hospital AS time_in_hospital_x_time_in_hospital,
    time_in_hospital::BIGINT * num_lab_procedures AS time_in_hospital_x_num_lab_procedures,
    time_in_hospital::BIGINT * num_medications AS time_in_hospital_x_num_medications,
    time_in_hospital::BIGINT * number_diagnoses AS time_in_hospital_x_number_diagnoses,
    time_in_hospital::BIGINT * num_procedures AS time_in_hospital_x_num_procedures,
    num_lab_procedures::BIGINT * num_lab_procedures AS num_lab_procedures_x_num_lab_procedures,
    num_lab_procedures::BIGINT * num_medications AS num_lab_procedures_x_num_medications,
    num_lab_procedures::BIGINT * number_diagnoses AS num_lab_procedures_x_number_diagnoses,
    num_lab_procedures::BIGINT * num_procedures AS num_lab_procedures_x_num_procedures,
    num_medications::BIGINT * num_medications AS num_medications_x_num_medications,
    num_medications::BIGINT * number_diagnoses AS num_medications_x_number_diagnoses,
    num_medications::BIGINT * num_procedures AS num_medications_x_num_procedures,
    number_diagnoses::BIGINT * number_diagnoses AS number_diagnoses_x_number_diagnoses,
    number_diagnoses::BIGINT * num_procedures AS number_diagnoses_x_num_procedures,
    num_procedures::BIGINT * num_procedures AS num_procedures_x_num_procedures
FROM encounters
