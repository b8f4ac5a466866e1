SELECT * EXCLUDE (created_date) FROM admissions WHERE length_of_stay BETWEEN 1 AND 30
