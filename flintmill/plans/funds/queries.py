"""Queries over the tables ``fund_records`` and ``fund_pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    create_map,
    desc,
    map_entries,
    when,
)

from flintmill.functions.numeric import finite_or_zero, zero_if_missing
from flintmill.ml.clustering import cluster_kmeans, sweep_cluster_count
from flintmill.ml.inspection import get_model_coefficients
from flintmill.ml.silhouette import silhouette_by_group
from flintmill.operators.correlation import correlation_matrix
from flintmill.operators.ordering import global_row_number
from flintmill.operators.profiling import null_profile, quantile_buckets
from flintmill.operators.relational import frequency_table
from flintmill.operators.reshaping import flatten_nested
from flintmill.operators.sampling import sample_rows
from flintmill.plans.funds import extraction, ranking, records, segmentation
from flintmill.sources.tables import create_local_dataframe, load_table
from flintmill.workspace import new_scratch_path


def fund_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested fields into ``parent_child`` columns and fill missing numeric values with 0."""
    return records.flatten_funds(_load_records(spark, data_dir))


def fund_credit_grade_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the credit shares into one column per grade found in the data."""
    return records.pivot_credit_grades(_load_records(spark, data_dir))


def fund_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in top-level and nested fields. The ranking would treat these as 0 or as unknown."""
    return null_profile(flatten_nested(_load_records(spark, data_dir)))


def fund_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per category code, least frequent first."""
    return frequency_table(
        _load_records(spark, data_dir), "category_code", "records", largest_first=False
    )


def fund_label_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the six categorical columns, assigning index 0 to the most frequent value."""
    funds = _load_records(spark, data_dir)
    encoded = records.add_label_indexes(funds, records.fit_label_indexes(funds))
    return encoded.select(
        "record_id",
        *[col(f"{column}_index").cast("int") for column in records.LABEL_COLUMNS],
    )


def fund_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the records."""
    sample = sample_rows(
        _load_records(spark, data_dir), ["record_id"], fraction=0.1, seed=42
    )
    return sample.select("record_id", "run_date", "name", "link")


def fund_growth_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranking's growth score, its components, and a variant that compares matching horizons."""
    return fund_flatten(spark, data_dir).select(
        "record_id",
        ranking.count_outperforming_returns().alias("wins"),
        ranking.growth_trend().alias("trend"),
        ranking.growth_score().alias("score"),
        ranking.growth_score(ranking.ALIGNED_BENCHMARKS).alias("aligned_score"),
    )


def fund_criterion_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's total rank and its ten components."""
    return ranking.rank_funds(fund_flatten(spark, data_dir)).select(
        "record_id", "run_date", *ranking.RANK_COLUMNS
    )


def fund_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten funds by star rating, then by total rank."""
    top_funds = ranking.get_top_funds(ranking.rank_funds(fund_flatten(spark, data_dir)))
    return top_funds.select(
        "run_date", "position", "record_id", *ranking.REPORT_COLUMNS
    )


def fund_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each fund's total rank from one daily report to the next."""
    return ranking.compute_rank_changes(
        ranking.rank_funds(fund_flatten(spark, data_dir))
    )


def fund_band_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's expense and credit bands, and its rank within the credit band."""
    banded = ranking.rank_within_bands(fund_flatten(spark, data_dir))
    return banded.select(
        "record_id", "run_date", "expense_band", "credit_band", "band_rank"
    )


def fund_credit_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers by descending credit quality: AAA share, then AA share."""
    return global_row_number(
        _load_credit_shares(spark, data_dir),
        [desc("aaa_share"), desc("aa_share"), "record_id"],
    )


def fund_credit_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the records into quartiles of roughly equal size by AAA share."""
    return quantile_buckets(
        _load_credit_shares(spark, data_dir).drop("aa_share"), "aaa_share"
    )


def fund_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across all measures, ranks and label indexes."""
    features = segmentation.build_fund_features(_load_records(spark, data_dir))
    return correlation_matrix(features.rows, features.names)


def fund_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to one of three segments."""
    return segmentation.run_segmentation_job(
        _load_records(spark, data_dir), new_scratch_path(spark, "segments")
    )


def fund_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids of the three segments, with one row per segment and feature."""
    features = segmentation.build_fund_features(_load_records(spark, data_dir))
    return segmentation.get_segment_centroids(
        features, cluster_kmeans(features.vectors(), segmentation.KEY_COLUMNS, 3)
    )


def fund_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids, cluster sizes and silhouette score for k from 2 to 5, to help choose k."""
    features = segmentation.build_fund_features(_load_records(spark, data_dir))
    clusters = [
        (
            k,
            cluster,
            centroid,
            result.members.get(cluster, 0),
            sum(result.members.values()),
            result.silhouette,
        )
        for k, result in sweep_cluster_count(
            features.vectors(), segmentation.KEY_COLUMNS, range(2, 6)
        ).items()
        for cluster, centroid in enumerate(result.centres)
    ]
    schema = "k int, cluster int, centre array<double>, members bigint, records bigint, silhouette double"
    return create_local_dataframe(spark, clusters, schema)


def fund_category_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores over the six risk measures, treating fund categories as clusters."""
    measures = [
        finite_or_zero(f"fund_risk.{measure}").alias(measure)
        for measure in records.RISK_MEASURES
    ]
    points = _load_records(spark, data_dir).select("category", *measures)
    return silhouette_by_group(points, "category", records.RISK_MEASURES)


def fund_rank_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's total rank, elastic-net prediction and train/test split assignment."""
    return segmentation.regress_total_rank(
        segmentation.build_fund_features(_load_records(spark, data_dir))
    ).predictions


def fund_rank_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and coefficients of the elastic-net model of the total rank."""
    regression = segmentation.regress_total_rank(
        segmentation.build_fund_features(_load_records(spark, data_dir))
    )
    (weights,) = get_model_coefficients(regression.model, regression.inputs)
    terms = [("intercept", weights.intercept), *weights.coefficients.items()]
    return create_local_dataframe(spark, terms, "term string, coefficient double")


def fund_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed row per fund from the stored listings."""
    return extraction.extract_listing_rows(_load_parsed_pages(spark, data_dir, "funds"))


def fund_page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fund house, risk and grades from each stored detail page."""
    return _section(spark, data_dir, "attributes").select(
        "page_id", "state", "content.*"
    )


def fund_page_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trailing returns of the fund and its category from each stored detail page."""
    return _flatten_comparison_section(_section(spark, data_dir, "returns"))


def fund_page_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the risk measures of the fund and its category from each stored detail page."""
    return _flatten_comparison_section(_section(spark, data_dir, "risk_measures"))


def fund_page_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top holdings, in page order, from each stored detail page."""
    holdings = coalesce("content", array()).alias("top_holdings")
    return _section(spark, data_dir, "holdings").select("page_id", "state", holdings)


def fund_credit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the credit grades and their portfolio shares from each stored chart response."""
    return _section(spark, data_dir, "credit").select(
        "page_id", "state", *_credit_mix_columns("content")
    )


def fund_damaged_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed sections of stored pages, to identify the pages to refetch."""
    return extraction.find_malformed_sections(
        _load_parsed_pages(spark, data_dir, *extraction.SECTIONS)
    )


def fund_unfetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the detail and credit pages of listed funds that have no successful fetch in that day's crawl."""
    return extraction.find_unfetched_pages(_load_pages(spark, data_dir))


def fund_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job and return the records read back from JSON, with numeric structs as arrays."""

    def struct_to_array(column: str) -> Column:
        return (
            when(col(column).isNotNull(), array(f"{column}.*"))
            .otherwise(array())
            .alias(column)
        )

    extracted = extraction.run_extraction_job(
        _load_pages(spark, data_dir),
        new_scratch_path(spark, "records"),
        new_scratch_path(spark, "damage"),
    )
    return extracted.select(
        "page_id",
        "row_no",
        "run_date",
        *extraction.LISTING_COLUMNS,
        *extraction.ATTRIBUTES,
        struct_to_array("fund_growth"),
        struct_to_array("cat_growth"),
        *_credit_mix_columns("credit_rating"),
        "top_holdings",
        struct_to_array("fund_risk"),
        struct_to_array("category_risk"),
        "damaged",
    )


def fund_pages_to_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction and ranking jobs in sequence, passing data between them only through files."""
    records_path = new_scratch_path(spark, "records")
    extraction.run_extraction_job(
        _load_pages(spark, data_dir), records_path, new_scratch_path(spark, "damage")
    )
    ranked = ranking.run_ranking_job(
        spark, records_path, new_scratch_path(spark, "reports")
    )
    return ranked.drop("record_id")


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fund_records")


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fund_pages", spread=True)


def _load_parsed_pages(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    return extraction.parse_pages(_load_pages(spark, data_dir), parts)


def _load_credit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = col("credit_rating")
    return _load_records(spark, data_dir).select(
        "record_id",
        zero_if_missing(shares["AAA"]).alias("aaa_share"),
        zero_if_missing(shares["AA"]).alias("aa_share"),
    )


def _section(spark: SparkSession, data_dir: str, section: str) -> DataFrame:
    return _load_parsed_pages(spark, data_dir, section).select(
        "page_id", f"{section}.*"
    )


def _flatten_comparison_section(section: DataFrame) -> DataFrame:
    return flatten_nested(
        section.select(
            "page_id", "state", "content.fund", col("content.category").alias("cat")
        )
    )


def _credit_mix_columns(credit_mix: str) -> list[Column]:
    entries = array_sort(map_entries(coalesce(credit_mix, create_map())))
    return [
        entries["key"].alias("credit_grades"),
        entries["value"].alias("credit_shares"),
    ]
