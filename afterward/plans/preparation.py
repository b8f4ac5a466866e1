"""Jobs that split, encode, scale and resample data for training."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterward.functions.draws import DEFAULT_SEED
from afterward.learning.designs import NumericEncoder
from afterward.operators import (
    cohort,
    encoding,
    encounters,
    feature_table,
    labels,
    metrics,
    resampling,
    splits,
)
from afterward.operators.encounters import KEY, LABEL
from afterward.operators.joins import union_all
from afterward.operators.missing import UNKNOWN
from afterward.operators.stay_features import (
    STAY_CATEGORICAL_COLUMNS,
    join_patient_demographics,
)
from afterward.sources.schemas import MEASURES, NUMERIC_FIELDS
from afterward.sources.scratch import materialize_as_parquet
from afterward.sources.store import Outputs
from afterward.sources.tables import read_table, read_tables, create_small_dataframe


def analysis_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the raw visits and select the feature analysis cohort, excluding unknown ages and young children."""
    return cohort.select_cohort(read_table(spark, data_dir, "raw_encounters"))


def encounter_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the encounter design matrix of numeric and one-hot encoded features.

    The ordered feature list is saved so that new records can be encoded with the same layout.
    """
    matrix, feature_list = encounters.build_design_matrix(
        read_table(spark, data_dir, "encounters")
    )
    Outputs(spark, output_dir).store(feature_list=feature_list)
    return matrix


def temporal_split_report(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    validation_share: float = 0.2,
) -> DataFrame:
    """Report the train, validation and test split boundaries, with each split's positive rate to reveal drift."""
    tables = read_tables(spark, data_dir, ["admissions", "patients", "readmissions"])
    return splits.build_split_report(
        feature_table.build_split_labels(tables, test_share, validation_share),
        labels.STAY_LABEL,
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the labelled encounters into train and test sets, stratified by label."""
    return splits.stratified_split(
        _read_labelled_encounters(spark, data_dir).select(KEY, LABEL),
        KEY,
        LABEL,
        test_share,
        seed=seed,
    )


def impute_and_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the cohort's missing numeric features with medians and encode its categorical features as integers.

    The medians and category codes are saved so that they can be applied to new data.
    """
    visits = analysis_cohort(spark, data_dir).drop(cohort.OUTCOME)
    numeric_columns, categorical_columns = cohort.get_cohort_features(visits)
    encoder = NumericEncoder(visits, numeric_columns + categorical_columns)
    medians = create_small_dataframe(
        spark,
        [(name, encoder.stand_ins[name]) for name in numeric_columns],
        "feature string, median double",
    )
    Outputs(spark, output_dir).store(medians=medians, codes=encoder.codes)
    return encoder.apply(visits)


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the numeric encounter features so that none dominates a distance metric or regularization term.

    The means and population standard deviations are saved so that they can be applied to new data.
    """
    numeric_features = read_table(spark, data_dir, "encounters").select(
        KEY, *NUMERIC_FIELDS
    )
    moments = encoding.compute_moments(numeric_features, NUMERIC_FIELDS)
    scaling_rows = [(name, *stats) for name, stats in moments.items()]
    Outputs(spark, output_dir).store(
        scaling=create_small_dataframe(
            spark, scaling_rows, "feature string, mean double, deviation double"
        )
    )
    return encoding.standardize(numeric_features, moments)


def target_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smoothing: float = encoding.TARGET_SMOOTHING,
) -> DataFrame:
    """Target-encode each stay category as its readmission rate, smoothed towards the overall rate.

    The encoding is fitted on the training split only to avoid label leakage. All stays are then encoded and saved.
    """
    outputs = Outputs(spark, output_dir)
    tables = read_tables(spark, data_dir, ["admissions", "patients", "readmissions"])
    stays = labels.with_label(
        join_patient_demographics(tables["admissions"], tables["patients"]),
        tables["readmissions"],
    )
    stays = splits.with_temporal_split(
        materialize_as_parquet(stays.fillna(UNKNOWN)), ["admission_id"]
    )
    fitted_codes = encoding.target_codes(
        stays, STAY_CATEGORICAL_COLUMNS, labels.STAY_LABEL, smoothing
    )
    codes = outputs.table("target_codes").replace(fitted_codes)
    outputs.store(
        encoded_stays=encoding.apply_codes(stays, STAY_CATEGORICAL_COLUMNS, codes)
    )
    return codes


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add squares and pairwise interactions of the encounter measures so linear models can fit nonlinear effects."""
    measures = read_table(spark, data_dir, "encounters").select(KEY, *MEASURES)
    return encoding.with_products(
        measures, encoding.get_polynomial_terms(MEASURES), "bigint"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class imbalance in the encounters table and the class weighting that would offset it."""
    return metrics.class_balance(read_table(spark, data_dir, "encounters"), LABEL)


def random_resample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write two class-balanced datasets and return the number of times each encounter occurs in each.

    'oversample' duplicates minority-class rows, and 'undersample' drops majority-class rows.
    """
    labelled = _read_labelled_encounters(spark, data_dir)
    balanced_by_method = Outputs(spark, output_dir).store(
        oversample=resampling.oversample(labelled, KEY, LABEL, seed),
        undersample=resampling.undersample(labelled, KEY, LABEL, seed),
    )
    occurrences = union_all(
        source.select(
            F.lit(method).alias("method"), KEY, LABEL, F.lit(copies).alias("copies")
        )
        for method, resampled in balanced_by_method.items()
        for source, copies in ((labelled, 0), (resampled, 1))
    )
    return occurrences.groupBy("method", KEY, LABEL).agg(
        F.sum("copies").cast("int").alias("copies")
    )


def smote_resample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the classes with SMOTE, interpolating synthetic encounters between similar minority-class ones.

    Synthetic samples are less prone to overfitting than duplicated rows. Returns the synthetic samples and also
    saves them together with the original rows.
    """
    return _run_synthetic_oversampling(
        spark, data_dir, output_dir, resampling.smote, seed
    )


def adasyn_resample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the classes with ADASYN: like ``smote_resample``, but focused on hard-to-classify minority rows."""
    return _run_synthetic_oversampling(
        spark, data_dir, output_dir, resampling.adasyn, seed
    )


def _run_synthetic_oversampling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    sampler: Callable,
    seed: int,
) -> DataFrame:
    outputs = Outputs(spark, output_dir)
    labelled = (
        _read_labelled_encounters(spark, data_dir)
        .select(KEY, *MEASURES, LABEL)
        .dropna()
    )
    synthetic_samples = outputs.table("new_rows").replace(
        sampler(labelled, KEY, LABEL, MEASURES, seed)
    )
    outputs.store(
        balanced_rows=resampling.append_synthetic_samples(labelled, synthetic_samples)
    )
    return synthetic_samples


def _read_labelled_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return encounters.filter_labelled(read_table(spark, data_dir, "encounters"))
