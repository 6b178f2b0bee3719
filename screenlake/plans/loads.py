"""Full and incremental loads, and the silver/gold refresh that follows them.

* ``full_load`` resets the lake: it starts a new resume epoch, replaces each
  bronze table with its feed's full-load file, then rebuilds silver and gold.
* ``incremental_load`` streams every not-yet-loaded increment file of all
  five feeds into bronze (``availableNow``: process what is there, then
  stop), waits for all five, then rebuilds silver and gold in full.
* ``refresh`` rebuilds the five silver and seven gold tables from stored
  bronze; the two gold summaries read the stored patient profile back.

Each stream batch overwrites its own bronze partition and its own
statistics row, so a batch replayed after a failure leaves no duplicates,
and the file source's checkpoint makes every file load once per epoch.

Records with too many or too few fields are never cut or padded: they go whole
to the feed's quarantine table beside bronze.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenlake.functions.rules import DEFAULT_AS_OF, to_int
from screenlake.plans import gold, silver
from screenlake.plans.bronze import BRONZE_BUILDERS, bronze_schema, to_bronze
from screenlake.sources.feeds import ARRIVED_AT, FEEDS, LANDING_FILE, Feed, HeaderMismatchError
from screenlake.sources.landing import feed_dir, full_load_glob, increment_glob, landing_name, record_fields, stream_landed_files
from screenlake.sources.records import LandedFile, exactly, inspect_files, read_files
from screenlake.sources.store import BATCH_COLUMN, FULL_LOAD_BATCH, LakeStore

def lineage(feed: Feed) -> list[Column]:
    """Hidden columns kept in bronze next to the landed text: its file, arrival and length in characters."""
    characters = sum((F.coalesce(F.length(c), F.lit(0)) for c in feed.columns), F.lit(0)).cast("long")
    return [F.col(LANDING_FILE).alias("_landing_file"), F.col(ARRIVED_AT).alias("_arrived_at"), characters.alias("_characters")]


# Bronze dataset name of each feed.
BRONZE_DATASETS = {feed.name: name for name, (feed, _) in BRONZE_BUILDERS.items()}

# Silver dataset name, builder and bronze input.
SILVER_DATASETS = [
    ("silver_details", silver.silver_details, "patient_details"),
    ("silver_demographics", silver.silver_demographics, "patient_demographics"),
    ("silver_risk_factors", silver.silver_risk_factors, "patient_cancer_risk"),
    ("silver_detections", silver.silver_detections, "patient_cancer_detection"),
    ("silver_risk_scores", silver.silver_risk_scores, "patient_risk_scores"),
]

GOLD_DATASETS = [
    "gold_patient_profile",
    "gold_risk_profile",
    "gold_detection_metrics",
    "gold_suburb_summary",
    "gold_insurance_income_summary",
    "gold_risk_vs_detection",
    "gold_age_group_detection_rate",
]

# Table comments used when stored datasets are published to the catalog.
DATASET_COMMENTS = {
    "bronze_details": "Landed patient details, raw text under snake_case names",
    "bronze_demographics": "Landed demographics, raw text under snake_case names",
    "bronze_risk_factors": "Landed risk-factor flags, raw text",
    "bronze_detections": "Landed detection events, raw text",
    "bronze_risk_scores": "Landed risk scores, likelihoods read as numbers and scaled by ten",
    "silver_details": "Patient details with typed id, name and address structs, birth date, checked phones, age band",
    "silver_demographics": "Demographics with recoded language and income and socio-economic profiles",
    "silver_risk_factors": "Risk factors as 0/1 flags with their count and a profile struct",
    "silver_detections": "Detections with typed date, stage number and detection type",
    "silver_risk_scores": "Risk scores with rounded likelihoods, their mean and maximum, and both tiers",
    "gold_patient_profile": "Patient details joined with demographics, income as a number",
    "gold_risk_profile": "Risk factors joined with scores for each patient",
    "gold_detection_metrics": "Detections re-stamped for the gold layer",
    "gold_suburb_summary": "Patient profile rows per suburb",
    "gold_insurance_income_summary": "Distinct patients per insurance class and income band",
    "gold_risk_vs_detection": "Mean detection probability and joined rows per risk-factor count",
    "gold_age_group_detection_rate": "Detection rate per age band",
}

# Ids of patients whose rows no load may bring back.
ERASED = "erased_patients"

# Independent table writes submitted at the same time.
PARALLEL_JOBS = 6

# The run mode that resets the lake, compared lower-cased and untrimmed.
FULL_LOAD_MODE = "prime"


# ------------------------------------------------------------- dispatch


def load_mode(job_type: Column | str) -> Column:
    """'full' for a job type that lower-cases to exactly 'prime'; 'incremental' otherwise (NULL too)."""
    c = F.col(job_type) if isinstance(job_type, str) else job_type
    return F.when(F.lower(c) == FULL_LOAD_MODE, F.lit("full")).otherwise(F.lit("incremental"))


def load_mode_dispatch(requests: DataFrame) -> DataFrame:
    """run_id, requested_at and the load mode chosen for each requested run."""
    return requests.select("run_id", "requested_at", load_mode("job_type").alias("mode"))


def load_bronze(
    spark: SparkSession,
    mode: str,
    landing_dir: str,
    store: LakeStore,
    run: str = "incremental",
    max_files_per_trigger: int | None = None,
) -> None:
    """Start the load that a dispatched run asked for and wait until bronze has its rows."""
    if mode == "full":
        load_bronze_full(spark, landing_dir, store)
    else:
        await_streams(start_increment_streams(spark, landing_dir, store, run, max_files_per_trigger))
        load_corrected(spark, landing_dir, store, run)


# ---------------------------------------------------------------- bronze


def load_bronze_full(spark: SparkSession, landing_dir: str, store: LakeStore) -> dict[str, tuple[list[str], int]]:
    """Fill a new epoch's bronze tables from the full-load files, then make that epoch current.

    The new epoch has no silver and gold tables yet, so none of the old ones
    outlives the load, and a load that dies leaves the previous tables as they were.

    Returns (names of files, rows) loaded per feed.
    """
    epoch = store.open_epoch()

    def load(feed: Feed) -> tuple[list[str], int]:
        files = _with_declared_header(inspect_files(spark, [full_load_glob(landing_dir, feed)]), feed)
        rows = without_erased(store, read_files(spark, files, feed), feed.key)
        result = store_landed(rows, feed, store.write_bronze_full)
        _write_batch_stats(store, epoch, feed.name, FULL_LOAD_BATCH, "full", *result)
        return result

    loaded = dict(zip(FEEDS, in_parallel([lambda f=f: load(f) for f in FEEDS.values()])))
    store.make_current()
    return loaded


def _write_batch_stats(store: LakeStore, epoch: str, feed: str, batch_id: int | str, run: str, files: list[str], rows: int):
    # One task without Python workers: every batch of every run writes such a row.
    stats = store.spark.range(0, 1, 1, 1).select(
        F.lit(feed).alias("feed"),
        F.lit(run).alias("run"),
        F.array(*[F.lit(name) for name in files]).cast("array<string>").alias("landing_files"),
        F.lit(int(rows)).cast("long").alias("rows"),
    )
    stats.write.mode("overwrite").parquet(
        f"{store.checkpoint_path(epoch, '_batches')}/feed_name={feed}/{BATCH_COLUMN}={batch_id}"
    )


def batch_stats(store: LakeStore, epoch: str | None = None) -> DataFrame:
    """Files and rows loaded by every batch of an epoch: feed, run, batch, files, rows, landing_files.

    Parts of one file can be in several batches; ``landing_files`` has the names.
    """
    epoch = epoch or store.current_epoch()
    return store.spark.read.parquet(store.checkpoint_path(epoch, "_batches")).select(
        "feed", "run", F.col(BATCH_COLUMN).alias("batch"), F.size("landing_files").cast("long").alias("files"), "rows", "landing_files"
    )


def without_erased(store: LakeStore, rows: DataFrame, key: str) -> DataFrame:
    """Landed rows without those of patients that were erased from this lake."""
    if not store.exists("_state", ERASED):
        return rows
    erased = store.read("_state", ERASED).select(F.col("patient_id").alias("_erased")).distinct()
    return rows.join(erased, to_int(key) == F.col("_erased"), "left_anti")


def store_landed(landed: DataFrame, feed: Feed, write: Callable[[DataFrame, str], None]) -> tuple[list[str], int]:
    """Store sound records as bronze rows and malformed ones whole in quarantine; (names of files, sound rows).

    ``write`` takes rows and the name of a bronze table.  Records are counted
    while bronze is written, so the landed files are read a second time only
    if some are malformed.  The names gathered are those of one batch's files,
    which a batch bounds by its files-per-trigger limit.
    """
    sound = F.col("malformed").isNull()
    observation = Observation()
    observed = landed.observe(
        observation,
        F.count_if(sound).alias("rows"),
        F.count_if(~sound).alias("malformed"),
        F.array_join(F.collect_set(LANDING_FILE), "/").alias("files"),
    )
    write(to_bronze(observed.where(sound), feed, lineage(feed)), feed.name)
    counts = observation.get
    if counts["malformed"]:
        write(_quarantined(landed, feed), quarantine_name(feed))
    return sorted(filter(None, counts["files"].split("/"))), int(counts["rows"])


def quarantine_name(feed: Feed) -> str:
    """The bronze table with the malformed records of a feed; absent while there are none."""
    return f"malformed_{feed.name}"


def _quarantined(records: DataFrame, feed: Feed) -> DataFrame:
    """Malformed records: the file, its arrival, the first field as parsed, and the record's whole text."""
    malformed = records.where(F.col("malformed").isNotNull())
    return malformed.select(LANDING_FILE, ARRIVED_AT, F.col(feed.columns[0]).alias("first_field"), F.col("malformed").alias("record"))


def _with_declared_header(files: list[LandedFile], feed: Feed) -> list[LandedFile]:
    """The same files; an error if one has other columns than declared."""
    for file in files:
        if not file.fits(feed):
            raise HeaderMismatchError(f"{file.uri}: expected columns {feed.header}, found {file.header}")
    return files


def load_files(store: LakeStore, files: list[LandedFile], feed: Feed, batch_id: int | str) -> tuple[list[str], int]:
    """Load the files with the declared header into one batch of bronze and report the others; (names of files, sound rows).

    A file with another header is set aside whole: none of its rows is loaded, and it
    stays where it landed until a corrected copy takes its place.
    """
    others = [f for f in files if not f.fits(feed)]
    if others:
        rows = store.spark.createDataFrame([(f.name, list(f.header)) for f in others], f"{LANDING_FILE} string, header array<string>")
        store.write_bronze_batch(rows.coalesce(1), set_aside_name(feed), batch_id)
    fitting = [f for f in files if f.fits(feed)]
    if not fitting:
        return [], 0
    landed = without_erased(store, read_files(store.spark, fitting, feed), feed.key)
    return store_landed(landed, feed, lambda rows, table: store.write_bronze_batch(rows, table, batch_id))


def set_aside_name(feed: Feed) -> str:
    """The table with the files of a feed that were set aside, and their headers; absent while there are none."""
    return f"set_aside_{feed.name}"


def _bronze_batch_writer(store: LakeStore, feed: Feed, epoch: str, run: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.select("path").collect()]
        files = inspect_files(store.spark, exactly(paths)) if paths else []
        _write_batch_stats(store, epoch, feed.name, batch_id, run, *load_files(store, files, feed, batch_id))

    return write


def load_corrected(spark: SparkSession, landing_dir: str, store: LakeStore, run: str = "incremental") -> None:
    """Load files that were set aside and have since landed again under the same name with the right header.

    A file stream never looks at a name twice, so these few files are looked up here.  Each
    has a batch of its own, which is loaded once.
    """
    for feed in FEEDS.values():
        if not store.exists("bronze", set_aside_name(feed)):
            continue
        names = [r[0] for r in store.read("bronze", set_aside_name(feed)).select(LANDING_FILE).distinct().collect()]
        waiting = [n for n in names if not store.exists("bronze", f"{feed.name}/{BATCH_COLUMN}={_corrected_batch(n)}/_SUCCESS")]
        if not waiting:
            continue
        there = spark.read.format("binaryFile").load(f"{feed_dir(landing_dir, feed)}/*").where(F.col("_metadata.file_name").isin(waiting)).select("path")
        paths = [r.path for r in there.collect()]
        for file in inspect_files(spark, exactly(paths)) if paths else []:
            if file.fits(feed):
                batch = _corrected_batch(file.name)
                _write_batch_stats(store, store.current_epoch(), feed.name, batch, run, *load_files(store, [file], feed, batch))


def _corrected_batch(name: str) -> str:
    return f"corrected-{hashlib.sha256(name.encode()).hexdigest()[:32]}"


def landing_report(spark: SparkSession, store: LakeStore) -> DataFrame:
    """Every landed increment and full-load file: its status and what bronze holds of it.

    ``status`` is 'loaded', 'set aside' for a wrong header, or 'corrected' if a right copy came later.
    """
    reports = []
    for feed in FEEDS.values():
        bronze = spark.read.parquet(store.bronze_path(feed.name)) if store.exists("bronze", feed.name) else spark.createDataFrame([], "_landing_file string, _characters long")
        loaded = bronze.groupBy(F.col("_landing_file").alias(LANDING_FILE)).agg(F.count(F.lit(1)).alias("bronze_rows"), F.sum("_characters").alias("bronze_characters"))
        aside = store.read("bronze", set_aside_name(feed)) if store.exists("bronze", set_aside_name(feed)) else spark.createDataFrame([], f"{LANDING_FILE} string")
        both = loaded.join(aside.select(landing_name(LANDING_FILE).alias(LANDING_FILE), F.lit(True).alias("aside")).distinct(), LANDING_FILE, "full")
        status = F.when(F.col("aside").isNull(), "loaded").when(F.col("bronze_rows").isNull(), "set aside").otherwise("corrected")
        counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bronze_rows", "bronze_characters")]
        reports.append(both.select(F.lit(feed.name).alias("feed"), LANDING_FILE, status.alias("status"), *counts))
    return reduce(DataFrame.union, reports)


def start_increment_streams(
    spark: SparkSession,
    landing_dir: str,
    store: LakeStore,
    run: str = "incremental",
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start one ``availableNow`` stream per feed that appends unseen increment files to bronze."""
    epoch = store.current_epoch() or store.start_epoch()
    queries = []
    for feed in FEEDS.values():
        files = stream_landed_files(spark, increment_glob(landing_dir, feed), max_files_per_trigger)
        queries.append(
            files.writeStream.foreachBatch(_bronze_batch_writer(store, feed, epoch, run))
            .option("checkpointLocation", store.checkpoint_path(epoch, feed.name))
            .trigger(availableNow=True)
            .start()
        )
    return queries


def await_streams(queries: list[StreamingQuery]) -> None:
    """Wait for every stream; if one fails, stop the others and raise its error."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        error = q.exception()
        if error is not None:
            raise error


def bronze_counts(store: LakeStore) -> dict[str, int]:
    """Rows in each bronze table; 0 for a table nothing has been loaded into yet."""
    counts = in_parallel([
        lambda feed=feed: store.read_bronze(feed, bronze_schema(store.spark, feed)).count() if store.exists("bronze", feed) else 0
        for feed in FEEDS
    ])
    return dict(zip(FEEDS, counts))


def in_parallel(tasks: list) -> list:
    """Run independent Spark actions from a small thread pool so their jobs overlap.

    Each task submits its own jobs; Spark schedules them side by side, which
    keeps executors busy while any one job waits on its driver-side steps.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(len(tasks), PARALLEL_JOBS))) as pool:
        return list(pool.map(lambda task: task(), tasks))


# --------------------------------------------------------- silver, gold


def refresh(
    spark: SparkSession, store: LakeStore, as_of: dt.date = DEFAULT_AS_OF, catalog: str | None = None
) -> DataFrame:
    """Rebuild and store five silver and seven gold tables; dataset, layer and row_count of each.

    With ``catalog`` set, each table is also registered as ``<catalog>_<layer>.<dataset>``
    with its comment and a ``quality`` property naming its layer.
    """
    stored: dict[str, DataFrame] = dict(
        zip(
            [name for name, _, _ in SILVER_DATASETS],
            in_parallel([
                lambda name=name, build=build, feed=feed: store.write(
                    build(store.read_bronze(feed, bronze_schema(spark, feed)), as_of), "silver", name
                )
                for name, build, feed in SILVER_DATASETS
            ]),
        )
    )
    profile = store.write(
        gold.gold_patient_profile(stored["silver_details"], stored["silver_demographics"], as_of),
        "gold", "gold_patient_profile",
    )
    builds = {
        "gold_risk_profile": lambda: gold.gold_risk_profile(
            stored["silver_risk_factors"], stored["silver_risk_scores"], as_of
        ),
        "gold_detection_metrics": lambda: gold.gold_detection_metrics(stored["silver_detections"], as_of),
        "gold_suburb_summary": lambda: gold.gold_suburb_summary(profile, as_of),
        "gold_insurance_income_summary": lambda: gold.gold_insurance_income_summary(profile, as_of),
        "gold_risk_vs_detection": lambda: gold.gold_risk_vs_detection(
            stored["silver_risk_factors"], stored["silver_detections"]
        ),
        "gold_age_group_detection_rate": lambda: gold.gold_age_group_detection_rate(
            stored["silver_details"], stored["silver_risk_factors"], stored["silver_detections"]
        ),
    }
    stored["gold_patient_profile"] = profile
    written = in_parallel([lambda name=name, build=build: store.write(build(), "gold", name) for name, build in builds.items()])
    stored.update(zip(builds, written))
    names = [n for n, _, _ in SILVER_DATASETS] + GOLD_DATASETS
    counts = in_parallel([lambda name=name: stored[name].count() for name in names])
    rows = [(name, "silver" if name.startswith("silver") else "gold", n) for name, n in zip(names, counts)]
    if catalog:
        for name, layer, _ in rows:
            store.publish(layer, name, DATASET_COMMENTS[name], catalog)
    return spark.createDataFrame(rows, "dataset string, layer string, row_count bigint")


def bronze_datasets(spark: SparkSession, store: LakeStore, catalog: str | None = None) -> DataFrame:
    """The five bronze datasets with their row counts, also registered if ``catalog`` is set."""
    if catalog:
        for feed, name in BRONZE_DATASETS.items():
            store.publish("bronze", feed, DATASET_COMMENTS[name], catalog)
    counts = [(BRONZE_DATASETS[feed], "bronze", n) for feed, n in bronze_counts(store).items()]
    return spark.createDataFrame(counts, "dataset string, layer string, row_count bigint")


def full_load(
    spark: SparkSession, landing_dir: str, root: str, as_of: dt.date = DEFAULT_AS_OF, catalog: str | None = None
) -> DataFrame:
    """Reset the lake, load every full-load file, rebuild silver and gold: 17 dataset counts."""
    store = LakeStore(spark, root)
    load_bronze(spark, "full", landing_dir, store)
    return bronze_datasets(spark, store, catalog).unionByName(refresh(spark, store, as_of, catalog))


def incremental_load(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Append unseen increment files of all five feeds, then rebuild silver and gold: 17 counts."""
    store = LakeStore(spark, root)
    load_bronze(spark, "incremental", landing_dir, store, max_files_per_trigger=max_files_per_trigger)
    return bronze_datasets(spark, store, catalog).unionByName(refresh(spark, store, as_of, catalog))


def load_records(spark: SparkSession, landing_dir: str, root: str, feed: Feed) -> DataFrame:
    """Load landed files record by record: sound ones into bronze, malformed ones whole into quarantine.

    A record is malformed when it has more or fewer fields than the feed
    declares.  Returns ``landing_file, quarantined, fields`` of every record,
    read back from both tables; an empty field is NULL.
    """
    store = LakeStore(spark, root)
    files = _with_declared_header(inspect_files(spark, [f"{feed_dir(landing_dir, feed)}/*"]), feed)
    landed = without_erased(store, read_files(spark, files, feed), feed.key)
    records = store.write(landed, "bronze", f"landed_{feed.name}")  # parsed once for both tables
    sound = records.where(F.col("malformed").isNull()).drop("malformed")
    store.write_bronze_full(to_bronze(sound, feed, lineage(feed)), feed.name)
    store.write_bronze_full(_quarantined(records, feed), quarantine_name(feed))
    bronze, quarantine = (spark.read.parquet(store.bronze_path(name)) for name in (feed.name, quarantine_name(feed)))
    values = [F.nullif(F.col(c).cast("string"), F.lit("")) for c in store.read_bronze(feed.name).columns]
    return bronze.select(
        F.col("_landing_file").alias(LANDING_FILE), F.lit(False).alias("quarantined"), F.array(*values).alias("fields")
    ).union(quarantine.select(LANDING_FILE, F.lit(True), record_fields("record")))


def silver_gold_refresh(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The scheduled refresh after ingestion: 12 silver and gold dataset counts."""
    return refresh(spark, LakeStore(spark, root), as_of)


def append_merge_schema(spark: SparkSession, store: LakeStore, feed: str, first: DataFrame, later: DataFrame) -> DataFrame:
    """Write ``first`` as the full load, append ``later`` (which may add columns), read back merged.

    Rows written before a column existed read it as NULL.
    """
    store.write_bronze_full(first, feed)
    store.write_bronze_batch(later, feed, 0)
    return store.read_bronze(feed)
