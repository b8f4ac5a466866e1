"""Test the published views, and compare the per-stay report with the flat join that defines it."""

import pyarrow.compute as pc

from afterward.plans import reports
from afterward.sources.schemas import HOSPITAL_SCHEMAS
from tests.awkward import generate_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_input_file,
    run_sql,
    run_named_query,
)

FLAT_JOIN_COUNTS_SQL = """
SELECT
    stay.admission_id, count(earlier.admission_id) AS previous_admissions, count(diagnosis_id) AS diagnosis_count,
    count(lab_id) FILTER (abnormal_flag IN ('L', 'H')) AS abnormal_lab_count, count(procedure_id) AS procedure_count
FROM (FROM admissions SEMI JOIN patients USING (patient_id)) stay
LEFT JOIN diagnoses USING (admission_id)
LEFT JOIN lab_results USING (admission_id)
LEFT JOIN medications USING (admission_id)
LEFT JOIN stay_procedures USING (admission_id)
LEFT JOIN readmissions ON original_admission_id = stay.admission_id
LEFT JOIN admissions earlier ON earlier.patient_id = stay.patient_id AND earlier.discharge_date < stay.admission_date
GROUP BY stay.admission_id, readmission_id
"""


def test_fan_out_counts_match_flat_join(spark, tmp_path):
    for name in HOSPITAL_SCHEMAS:
        append_input_file(
            tmp_path, name, make_arrow_table(name, generate_edge_case_rows(name)[:40])
        )
    expected = run_sql(tmp_path, FLAT_JOIN_COUNTS_SQL)
    assert_same_rows(
        reports.admission_features(spark, str(tmp_path)).select(expected.column_names),
        expected,
    )


def test_views_are_queryable_and_replaced_on_publish(spark, awkward_dir, small_dir):
    query = "SELECT * FROM patient_summary SEMI JOIN patients USING (patient_id)"
    result = reports.query_reports(spark, awkward_dir, query)
    assert_same_rows(result, run_named_query(awkward_dir, "patient_summary"))

    overview = reports.publish_report_views(spark, small_dir).collect()
    assert [row.view_name for row in overview] == list(reports.VIEWS)
    for view, row_count, column_count, readmission_total in overview:
        report = run_named_query(small_dir, view)
        readmission_col = reports.VIEWS[view][1]
        assert (row_count, column_count) == report.shape
        assert readmission_total == (
            pc.sum(report[readmission_col]).as_py() if readmission_col else None
        )
