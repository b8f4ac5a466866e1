"""Build model inputs from the flat encounter table and from scoring forms, which share the same fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterward.operators.encoding import categories
from afterward.operators.ordering import with_row_number
from afterward.sources.schemas import FORM_FIELDS, TEXT_FIELDS
from afterward.sources.scratch import checkpointed
from afterward.sources.tables import create_small_dataframe

KEY = "patient_id"
LABEL = "readmitted"

GENDER_CODES = {"Male": 0.0, "Female": 1.0}
# Inclusive upper bounds of age bins 0 to 3. The first bin excludes age 0.
AGE_BIN_UPPER_BOUNDS = (30, 50, 70, 100)

ONE_HOT_FIELDS = tuple(name for name in TEXT_FIELDS if name != "gender")
BASE_FEATURES = tuple(name for name in FORM_FIELDS if name not in ONE_HOT_FIELDS)
EXTENDED_FEATURES = (*BASE_FEATURES, "lab_per_day", "age_group")


def filter_labelled(encounters: DataFrame) -> DataFrame:
    """Keep encounters whose label is 0 or 1."""
    return encounters.filter(F.col(LABEL).isin(0, 1))


def filter_complete_cases(encounters: DataFrame) -> DataFrame:
    """Keep labelled encounters with no nulls and a recognised gender."""
    return filter_labelled(encounters).dropna().filter(encode_gender().isNotNull())


def filter_complete_measures(encounters: DataFrame) -> DataFrame:
    """Keep labelled encounters whose numeric features will all be non-null after ``with_measures``."""
    is_derivable = F.col("age").between(1, AGE_BIN_UPPER_BOUNDS[-1]) & (
        F.col("time_in_hospital") != 0
    )
    return (
        filter_labelled(encounters)
        .dropna(subset=list(BASE_FEATURES))
        .filter(is_derivable & encode_gender().isNotNull())
    )


def encode_gender() -> Column:
    """Encode male as 0 and female as 1, ignoring case and surrounding whitespace. Other values become null."""
    gender = F.col("gender")
    # Try exact matches first, so nearly all rows skip the regex.
    exact_matches = [
        F.when(gender == name, code) for name, code in GENDER_CODES.items()
    ]
    regex_matches = [
        F.when(gender.rlike(rf"(?iU)\A\s*{name}\s*\z"), code)
        for name, code in GENDER_CODES.items()
    ]
    return F.coalesce(*exact_matches, *regex_matches)


def with_measures(encounters: DataFrame) -> DataFrame:
    """Encode gender and add ``lab_per_day`` and ``age_group``. Values that cannot be derived are null."""
    age = F.col("age")
    age_bins = [
        F.when(age.between(1, upper), float(index))
        for index, upper in enumerate(AGE_BIN_UPPER_BOUNDS)
    ]
    return encounters.withColumns(
        {
            "gender": encode_gender(),
            "lab_per_day": F.try_divide("num_lab_procedures", "time_in_hospital"),
            "age_group": F.coalesce(*age_bins),
        }
    )


def build_design_matrix(encounters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the design matrix of numeric features and one-hot ``indicators``, and the ordered feature list.

    The encoding is sparse: each row lists the names of its active indicators, so it scales to any number of levels.
    """
    levels = checkpointed(categories(encounters, ONE_HOT_FIELDS))
    first_levels = levels.select(
        *[
            F.min(F.when(levels.feature == name, levels.category))
            for name in ONE_HOT_FIELDS
        ]
    )
    reference_levels = list(first_levels.first())
    indicators = [
        F.when(F.col(name) != reference_level, F.concat(F.lit(f"{name}_"), name))
        for name, reference_level in zip(ONE_HOT_FIELDS, reference_levels)
    ]
    numeric_columns = [F.col(name).cast("double") for name in EXTENDED_FEATURES]
    matrix = with_measures(encounters).select(
        KEY,
        *numeric_columns,
        F.array_compact(F.array(*indicators)).alias("indicators"),
        LABEL,
    )

    indexed_levels = levels.withColumn(
        "place",
        F.array_position(F.lit(list(ONE_HOT_FIELDS)), levels.feature).cast("int"),
    )
    indicator_levels = indexed_levels.filter(
        F.col("category") != F.element_at(F.lit(reference_levels), F.col("place"))
    )
    indicator_features = with_row_number(
        indicator_levels, ["place", "category"]
    ).select(
        F.col("position") + len(EXTENDED_FEATURES),
        F.concat_ws("_", "feature", "category"),
    )
    numeric_features = create_small_dataframe(
        encounters.sparkSession,
        enumerate(EXTENDED_FEATURES),
        "position bigint, feature string",
    )
    return matrix, numeric_features.union(indicator_features)
