"""Feature definitions and encoding for the flat encounter table and the study cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterward.learning.steps import Design, EncounterMeasures, FillMissing
from afterward.operators import encoding, missing
from afterward.operators.encounters import (
    EXTENDED_FEATURES,
    ONE_HOT_FIELDS,
    BASE_FEATURES,
)
from afterward.operators.requests import NUMBER_FIELDS, TEXT_FIELDS
from afterward.session import run_concurrently
from afterward.sources.scratch import checkpointed


def build_basic_design(rows: DataFrame) -> Design:
    """Build a design with gender, the eight numeric fields and one-hot levels of other text fields in ``rows``."""
    return Design(
        [EncounterMeasures()],
        BASE_FEATURES,
        encoding.fit_one_hot_levels(rows, ONE_HOT_FIELDS),
    )


def build_extended_design(rows: DataFrame) -> Design:
    """Build a design with the features of ``build_basic_design`` plus labs per day and the age band."""
    return Design(
        [EncounterMeasures()],
        EXTENDED_FEATURES,
        encoding.fit_one_hot_levels(rows, ONE_HOT_FIELDS),
    )


def build_request_design() -> Design:
    """Build a design from the fields of a scoring request, with gender encoded."""
    return Design([EncounterMeasures()], (*NUMBER_FIELDS, *TEXT_FIELDS))


def with_median_imputation(design: Design, training_df: DataFrame) -> Design:
    """Return the design with an added step that imputes missing numeric values with their training medians."""
    medians = missing.stand_ins(design.encode(training_df), design.numbers)
    return Design(
        [*design.steps, FillMissing(values=medians)], design.numbers, design.indicators
    )


class NumericEncoder:
    """Median imputation for numeric columns and label encoding for text columns, fitted on ``rows``.

    The label mapping stays in a DataFrame, so there is no limit on column cardinality.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        _, self.text = missing.split_columns_by_type(rows, columns)
        self.stand_ins, self.codes = run_concurrently(
            rows.sparkSession,
            [
                lambda: missing.stand_ins(rows, columns),
                lambda: checkpointed(
                    encoding.fit_label_codes(rows.fillna(missing.UNKNOWN), self.text)
                ),
            ],
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Impute and encode the fitted columns so that all of them are numeric."""
        return encoding.apply_codes(
            missing.fill(rows, self.stand_ins), self.text, self.codes
        )
