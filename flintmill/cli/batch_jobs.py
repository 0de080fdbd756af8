"""Command-line batch jobs, each returning a DataFrame."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flintmill.cli.options import (
    JobGroup,
    optional_option,
    overwrite_option,
    key_value_option,
    required_option,
    result,
    run_date,
    flag_option,
)
from flintmill.ml.classifiers import ALL_FAMILIES
from flintmill.plans.auctions import bids
from flintmill.plans.funds import extraction, ranking, segmentation
from flintmill.plans.headlines import classification as headlines
from flintmill.plans.heart import classification as heart
from flintmill.plans.landing import files
from flintmill.plans.named import discover_queries
from flintmill.plans.passengers import submission, survival
from flintmill.plans.products import catalog, recommendation
from flintmill.plans.travel import feeds
from flintmill.sources.database import Database, scan_jdbc
from flintmill.sources.object_store import ObjectStore
from flintmill.sources.views import sql_over_views

BATCH_JOBS = JobGroup(result())
job = BATCH_JOBS.job

_ASIN = required_option("asin", "id of the product")
_CATALOG = required_option("catalog", "folder of the catalogue")
_EXAMS = required_option("exams", "CSV exams")
_PRODUCTS = required_option("products", "JSON products, gzipped or not")
_REVIEWS = required_option("reviews", "JSON reviews, gzipped or not")
_FIELDS = key_value_option(
    "field",
    "asin, reviewer_id or rating, and its field in the files; by default reviewerID and overall",
)


@job(
    required_option("pages", "Parquet pages"),
    required_option("records", "JSON records to append to"),
    required_option("damage", "JSON damage report to append to"),
    run_date(),
)
def extract_funds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract nested fund records from stored pages."""
    return extraction.run_extraction_job(
        spark.read.parquet(args.pages), args.records, args.damage, args.run_date
    )


@job(
    required_option("records", "JSON records by run date"),
    required_option("reports", "folder of the daily reports"),
    run_date(),
    flag_option("single-file", "write each day's report as one file"),
    overwrite_option("replace earlier reports of the same dates"),
)
def rank_funds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank each day's funds and write dated CSV reports."""
    return ranking.run_ranking_job(
        spark, args.records, args.reports, args.run_date, args.single_file, args.mode
    )


@job(
    required_option("records", "Parquet fund records"),
    required_option("segments", "new folder for centres and members"),
    optional_option("count", "number of segments", type=int, default=3),
)
def segment_funds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster the ranked funds into segments."""
    return segmentation.run_segmentation_job(
        spark.read.parquet(args.records), args.segments, args.count
    )


@job(_EXAMS, required_option("models", "new folder for the best models"))
def classify_exams(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune, compare and save eight heart disease classifiers."""
    return heart.run_classification_job(spark, args.exams, args.models)


@job(
    _EXAMS,
    required_option("models", "folder that classify-exams wrote"),
    required_option(
        "classifier",
        "which of its models to use",
        choices=[family.name for family in ALL_FAMILIES],
    ),
)
def score_exams(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score new exams with a saved classifier."""
    return heart.score_exams(
        heart.read_exams(spark, args.exams), args.models, args.classifier
    )


@job(
    required_option("passengers", "CSV passengers"),
    optional_option("seed", "seed of the splits", type=int, default=0),
)
def predict_survival(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict which passengers survive."""
    return survival.run_survival_job(spark, args.passengers, args.seed)


@job(
    required_option("training", "CSV passengers with their fate"),
    required_option("scoring", "CSV passengers to answer for"),
    required_option("submission", "folder of the CSV answers"),
    overwrite_option("replace an earlier submission"),
)
def submit_survival(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on labelled passengers and write predictions for the scoring set."""
    return submission.run_submission_job(
        spark, args.training, args.scoring, args.submission, args.mode
    )


@job(
    required_option("headlines", "CSV headlines"),
    flag_option("balanced", "use a sample that evens out the categories"),
)
def classify_headlines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare eight classifiers on three feature representations of news headlines."""
    return headlines.run_classification_job(
        spark, args.headlines, balanced=args.balanced
    )


@job(_PRODUCTS, _CATALOG)
def load_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the product catalog."""
    return catalog.run_catalog_load_job(spark, args.products, args.catalog).read()


@job(
    _REVIEWS,
    required_option("ratings", "folder of the ratings table"),
    _FIELDS,
    overwrite_option("replace an earlier table"),
)
def load_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load reviews into a typed ratings table."""
    fields = recommendation.REVIEW_FIELDS | dict(args.field)
    return recommendation.run_ratings_load_job(
        spark, args.reviews, args.ratings, fields, args.mode
    )


@job(_PRODUCTS, _REVIEWS, _CATALOG, _FIELDS)
def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the catalog, learn product vectors from ratings, and list similar products."""
    fields = recommendation.REVIEW_FIELDS | dict(args.field)
    return recommendation.run_recommendation_job(
        spark, args.products, args.reviews, args.catalog, fields=fields
    )


@job(_CATALOG, _ASIN)
def fetch_product(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch one catalog record by id."""
    return catalog.fetch_record(spark, args.catalog, args.asin)


@job(
    _CATALOG,
    required_option("value", "keyword to match exactly"),
    optional_option(
        "field",
        "column to match; by default the main category",
        default="main_category",
    ),
    optional_option("size", "most records to return", type=int, default=10),
)
def find_products(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch catalog records by exact keyword match."""
    catalog_df = catalog.existing_catalog(spark, args.catalog).read()
    return catalog.lookup_records(catalog_df, args.field, args.value, args.size)


@job(_CATALOG, _ASIN, optional_option("size", "products to list", type=int, default=5))
def find_similar(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the products most similar to a given product, using the catalog's stored vectors."""
    catalog_df = catalog.existing_catalog(spark, args.catalog).read()
    return recommendation.describe_similar(
        catalog_df, args.size, col("asin") == args.asin
    ).orderBy("position")


@job(
    required_option("responses", "Parquet travel responses"),
    required_option("pid", "the person to trace"),
    required_option("timeline", "new folder for that person's CSV timeline"),
)
def trace_travel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sort travel entries chronologically and write one person's timeline."""
    return feeds.run_timeline_job(
        spark.read.parquet(args.responses), args.pid, args.timeline
    )


@job(required_option("bids", "CSV bids"))
def report_auctions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the highest price per item and auction."""
    return bids.run_report_job(spark, args.bids)


@job(
    required_option("landing", "folder of landed CSV files"),
    required_option("target", "URI of the export"),
    key_value_option(
        "store-option",
        "Hadoop option of the target store; keep credentials in --config",
    ),
    overwrite_option("replace an earlier export"),
)
def export_auctions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export well-formed rows from auction files in the landing folder."""
    return bids.run_export_job(
        spark, args.landing, args.target, dict(args.store_option), mode=args.mode
    )


@job(required_option("games", "CSV games"))
def count_games(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count games per release year."""
    return files.count_games_per_year(spark, args.games)


@job(
    required_option("plays", "CSV plays"), required_option("listeners", "CSV listeners")
)
def count_plays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count track plays by the listener's gender."""
    return files.count_plays_by_gender(spark, args.plays, args.listeners)


@job(required_option("path", "folder of CSV files with headers"))
def describe_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the columns, types and size of CSV files."""
    return files.describe_csv_folders(spark, {args.path: args.path})


@job(required_option("path", "folder or pattern of JSON lines"))
def describe_json(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile JSON Lines files, reporting each field's type and how often it is populated."""
    return files.describe_json_files(spark, args.path).orderBy("path")


@job(required_option("path", "folder or pattern of JSON lines"))
def load_json(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load JSON Lines files without a predefined schema, preserving rare fields and malformed lines."""
    return files.load_json_files(spark, args.path)


@job(
    required_option("source", "URI of the Parquet files"),
    optional_option("endpoint", "address of the store"),
    optional_option(
        "access-key", "keep it in --config; by default the cluster's credentials apply"
    ),
    optional_option("secret-key", "keep it in --config"),
    optional_option("max-connections", "connections of each executor", type=int),
)
def read_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a full Parquet dataset from an object store."""
    store = ObjectStore(
        args.endpoint, args.access_key, args.secret_key, args.max_connections
    )
    return store.scan_parquet(spark, args.source)


@job(
    required_option("url", "JDBC address"),
    required_option("table", "table to read"),
    required_option("key", "number or date column to split by"),
    optional_option("ranges", "parallel connections", type=int, default=8),
    key_value_option(
        "property", "connection property; keep user and password in --config"
    ),
)
def read_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a full table over JDBC in parallel, partitioned by key range."""
    return scan_jdbc(
        spark,
        Database(args.url, dict(args.property)),
        args.table,
        args.key,
        args.ranges,
    )


@job(
    required_option("query", "SQL text"),
    key_value_option("view", "name of a view, and the path of its Parquet table"),
)
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over Parquet tables registered as views."""
    return sql_over_views(
        spark, {name: spark.read.parquet(path) for name, path in args.view}, args.query
    )


@job(
    required_option(
        "name", "one of: %(choices)s", choices=list(discover_queries()), metavar="NAME"
    ),
    required_option("tables", "folder of Parquet tables"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the named queries on a folder of tables."""
    return discover_queries()[args.name](spark, args.tables)
