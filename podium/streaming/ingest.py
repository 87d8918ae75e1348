"""Incremental ingestion of the request logs with Structured Streaming.

Each log is read as a file stream and de-duplicated on `seq` by Spark's
stateful `dropDuplicates`; that state lives in the query's checkpoint, so a
record delivered again, also after a stop and restart, is seen once.  No
watermark is set: late `submitted_at` values are processed, never dropped.

Each micro-batch is checkpointed once (so its several writes read one copy
instead of re-running the de-duplication), runs the batch job's operators in
`foreachBatch`, and writes
its output into `<out>/<table>/batch_id=<n>` with overwrite, so a micro-batch
that Spark replays after a failure rewrites the same folder instead of adding
a second copy.  Where a record's result depends on records that may arrive
later (an email claimed by a smaller seq, the files of one upload), a batch
recomputes only the emails or uploads it touched, from every record seen so
far, and writes their current result; the newest batch's row wins, and each run
ends by publishing the tables without the rows that were replaced or withdrawn.  Those
records are kept in hash-bucket folders of their key, and a micro-batch
reads back only the buckets it touched.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from podium.functions.text import account_key
from podium.operators import changes
from podium.operators.positions import assign_ids, last_id, max_id
from podium.plans.reports import REPORT_DATE
from podium.session import stable, work_dir
from podium.sources import schemas
from podium.sources.tables import Tables, load_tables, publish_tables, typed

BATCH = "batch_id"
BUCKET = "bucket"

# Hash buckets of the records a stream keeps (forms by email, files by
# upload).  A micro-batch reads back only the buckets its own records fall
# in, so the re-read grows with the touched keys' buckets, not the history.
# A bucket stays fixed for the life of a stream's output folder.
KEY_BUCKETS = 64


# ---------------------------------------------------------------- plumbing


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder of files (listed by Spark's `binaryFile` source)."""
    try:
        files = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    except AnalysisException:
        return False
    return any(not r.path.rstrip("/").endswith("/" + os.path.basename(path)) for r in files)


def log_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A request log of the store as a typed file stream.

    A log stored as a folder of Parquet files is streamed as such; a log
    stored as one file is streamed from its folder, filtered to that file.
    """
    path = os.path.join(location, f"{name}.parquet")
    reader = spark.readStream.schema(schemas.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def write_batch(df: DataFrame, out: str, name: str, batch_id: int, bucketed: bool = False) -> None:
    """Write one micro-batch's rows of `name`; a replay overwrites them.

    With `bucketed`, rows are laid out in `bucket=<k>` folders by their
    `bucket` column.
    """
    writer = df.write.mode("overwrite")
    if bucketed:
        writer = writer.partitionBy(BUCKET)
    writer.parquet(f"{out}/{name}/{BATCH}={batch_id}")


def read_batches(
    spark: SparkSession,
    out: str,
    name: str,
    schema: StructType,
    before: int | None = None,
    buckets: list[int] | None = None,
) -> DataFrame:
    """Rows of `name` written by earlier micro-batches (all when `before` is None).

    `buckets` reads only those bucket folders of a bucketed table; the
    filter on the partition column prunes the other folders unread.
    """
    fields = [*schema.fields, StructField(BATCH, LongType(), False)]
    if buckets is not None:
        fields.append(StructField(BUCKET, LongType(), False))
    full = StructType(fields)
    path = f"{out}/{name}"
    try:
        df = spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    if buckets is not None:
        df = df.where(F.col(BUCKET).isin(buckets) if buckets else F.lit(False))
    return df if before is None else df.where(F.col(BATCH) < before)


def _touched_buckets(bucketed: DataFrame) -> list[int]:
    """Bucket numbers present in a micro-batch: at most KEY_BUCKETS values."""
    return [r[0] for r in bucketed.select(BUCKET).distinct().collect()]


def latest(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the row written by the newest micro-batch (one row per key)."""
    newest = rows.groupBy(key).agg(F.max(BATCH).alias("__newest"))
    return rows.join(newest, [rows[key] == newest[key], rows[BATCH] == newest["__newest"]], "left_semi")


def _run(stream: DataFrame, process, out: str) -> None:
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- purchases

_OUTCOME = StructType(
    [StructField("seq", LongType()), StructField("status", schemas.StringType()), StructField("purchase_id", LongType())]
)


def streaming_purchase_ingest(
    spark: SparkSession,
    location: str,
    as_of=REPORT_DATE,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream checkout carts into purchases with one outcome per request.

    Each micro-batch is validated like the batch job.  New purchase ids
    continue after the largest id of the store and of earlier micro-batches.
    Running again with the same `out` resumes where the last run stopped, and
    `<out>/store` then holds the tables with every purchase made so far.
    Returns the outcomes written so far.
    """
    out = (out or work_dir(spark, "purchase_stream")).rstrip("/")
    t = load_tables(spark, location)
    # Looked up once for the run; each micro-batch then tells the next.
    earlier = read_batches(spark, out, "purchase", schemas.PURCHASE)
    given = [spark.range(1).select(F.greatest(last_id(t, "purchase"), max_id(earlier, "purchase_id"))).first()[0]]

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = stable(batch)
        tables, outcomes = changes.ingest_purchase_requests(t.with_last_id("purchase", given[0]), batch, as_of)
        write_batch(outcomes, out, "outcomes", batch_id)
        stored = read_batches(spark, out, "outcomes", _OUTCOME).where(F.col(BATCH) == batch_id)
        given[0] = max(given[0], stored.agg(F.max("purchase_id")).first()[0] or 0)
        write_batch(tables.appended("purchase"), out, "purchase", batch_id)
        rejected = stored.where(F.col("status") != changes.OK).select("seq", "status")
        write_batch(batch.join(rejected, "seq", "inner"), out, "purchase_request_rejected", batch_id)

    _run(log_stream(spark, location, "purchase_request", max_files_per_trigger).dropDuplicates(["seq"]), process, out)
    bought = read_batches(spark, out, "purchase", schemas.PURCHASE).drop(BATCH)
    publish_tables(spark, t.append(purchase=bought), location, f"{out}/store", whole=False)
    return read_batches(spark, out, "outcomes", _OUTCOME).drop(BATCH)


# ---------------------------------------------------------------- registrations

_FORM = schemas.REGISTRATION
_REG_OUTCOME = StructType(
    [
        StructField("seq", LongType()),
        StructField("status", schemas.StringType()),
        StructField("role", schemas.StringType()),
        StructField("account_id", LongType()),
    ]
)


def streaming_registration_ingest(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    key_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Stream sign-up forms into accounts, keeping email claims across micro-batches.

    A form of smaller seq that arrives late still claims its email: the
    micro-batch re-validates every form of the emails it touched and rewrites
    their outcomes.  An account id, once given, is kept while its form stays
    accepted; new ids continue after the store's and earlier batches' ids.
    After each run `<out>/store` holds the tables with exactly the accounts that
    are accepted by then.  Returns the current outcome of every form seen.
    """
    out = (out or work_dir(spark, "registration_stream")).rstrip("/")
    t = load_tables(spark, location)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Hash partitioning on the collated email is collation-aware (plain
        # hash() of the string is not), so the partition id is the bucket.
        batch = stable(
            batch.repartition(key_buckets, account_key("email")).withColumn(
                BUCKET, F.spark_partition_id().cast("bigint")
            )
        )
        earlier = read_batches(spark, out, "forms", _FORM, before=batch_id, buckets=_touched_buckets(batch))
        write_batch(batch, out, "forms", batch_id, bucketed=True)
        touched = batch.select(account_key("email").alias("__k")).hint("shuffle_hash")
        again = earlier.join(touched, account_key("email") == F.col("__k"), "left_semi")
        affected = batch.drop(BUCKET).unionByName(again.drop(BATCH, BUCKET))
        # Stored once: the ids, the outcomes and both account tables derive from it.
        checked = stable(changes.validate_registrations(t, affected).drop("__key"))

        before = read_batches(spark, out, "outcomes", _REG_OUTCOME, before=batch_id)
        prior = latest(before, "seq").select("seq", F.col("account_id").alias("__prior_id"))
        accepted = checked.where(F.col("status") == changes.OK)
        fresh = accepted.join(prior.where(F.col("__prior_id").isNotNull()), "seq", "left_anti")
        given = before.groupBy(F.col("role").alias("role_out")).agg(F.max("account_id").alias("__given"))
        static = F.when(
            F.col("role_out") == "client", max_id(t.client, "client_id")
        ).otherwise(max_id(t.photographer, "photographer_id"))
        numbered = fresh.select("seq", "role_out").join(F.broadcast(given), "role_out", "left").withColumn(
            "__base", F.greatest(static, F.coalesce("__given", F.lit(0)))
        )
        ids = assign_ids(numbered, [F.col("seq").asc()], F.col("__base"), "account_id", by=["role_out"]).select("seq", "account_id")
        account_id = F.when(F.col("status") == changes.OK, F.coalesce("__prior_id", "account_id")).alias("account_id")
        outcomes = checked.select("seq", "status", F.col("role_out").alias("role")).join(prior, "seq", "left").join(ids, "seq", "left")
        write_batch(outcomes.select("seq", "status", "role", account_id), out, "outcomes", batch_id)
        for table, rows in changes.account_rows(accepted.join(ids, "seq")).items():
            write_batch(typed(rows, table), out, table, batch_id)

    _run(log_stream(spark, location, "registration", max_files_per_trigger).dropDuplicates(["seq"]), process, out)
    accepted = {table: accepted_accounts(spark, out, table) for table in ("client", "photographer")}
    publish_tables(spark, t.append(**accepted), location, f"{out}/store", whole=False)
    return registration_outcomes(spark, out)


def registration_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Current outcome per form: the newest micro-batch's row."""
    return latest(read_batches(spark, out, "outcomes", _REG_OUTCOME), "seq").drop(BATCH)


def accepted_accounts(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Accounts of `table` ('client' or 'photographer') whose form is still accepted."""
    key = schemas.KEYS[table]
    current = registration_outcomes(spark, out).where(F.col("status") == changes.OK).select(
        F.col("account_id").alias(key)
    )
    return read_batches(spark, out, table, schemas.SCHEMAS[table]).drop(BATCH).join(current, key, "left_semi")


# ---------------------------------------------------------------- uploads

_UPLOAD_OUTCOME = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("target", schemas.StringType()),
        StructField("files", LongType()),
        StructField("status", schemas.StringType()),
    ]
)
_PHOTO_ROWS = {
    "delivered_photo": StructType([*schemas.DELIVERED_PHOTO.fields, StructField("upload_id", LongType())]),
    "portfolio_photo": StructType([*schemas.PORTFOLIO_PHOTO.fields, StructField("upload_id", LongType())]),
}
_PROFILE_ROWS = StructType([*schemas.PROFILE_PHOTO.fields, StructField("upload_id", LongType())])
_MARKS = StructType([StructField("upload_id", LongType()), StructField("purchase_id", LongType())])


def streaming_upload_ingest(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
    key_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Stream the upload log into delivered, portfolio and profile photos.

    Files of one upload may arrive in several micro-batches, so each batch
    re-validates the uploads it touched from all their files seen so far and
    rewrites their outcome and rows; `upload_stream_tables` reads the current
    state.  New photo ids continue after the store's and earlier batches' ids.
    After each run `<out>/store` holds the tables as one batch over all files
    seen would leave them.  Returns the current outcome of every upload seen.
    """
    out = (out or work_dir(spark, "upload_stream")).rstrip("/")
    t = load_tables(spark, location)

    def process(batch: DataFrame, batch_id: int) -> None:
        # One task per bucket, so each bucket folder gets one file per micro-batch.
        batch = stable(
            batch.repartition(key_buckets, "upload_id").withColumn(BUCKET, F.spark_partition_id().cast("bigint"))
        )
        write_batch(batch, out, "files", batch_id, bucketed=True)
        touched = batch.select("upload_id").distinct()
        files = (
            read_batches(spark, out, "files", schemas.PHOTO_UPLOAD, buckets=_touched_buckets(batch))
            .where(F.col(BATCH) <= batch_id)
            .join(touched, "upload_id", "left_semi")
            .drop(BATCH, BUCKET)
        )
        manifest = changes.photo_manifest(files)
        outcomes = changes.validate_uploads(t, manifest)
        write_batch(outcomes, out, "outcomes", batch_id)
        stored = read_batches(spark, out, "outcomes", _UPLOAD_OUTCOME).where(F.col(BATCH) == batch_id).drop(BATCH)
        accepted = manifest.join(stored.where(F.col("status") == changes.OK).select("upload_id", "target"), "upload_id")

        for table, target in (("delivered_photo", "delivery"), ("portfolio_photo", "portfolio")):
            given = read_batches(spark, out, table, _PHOTO_ROWS[table], before=batch_id)
            base = F.greatest(max_id(t[table], "photo_id"), max_id(given, "photo_id"))
            rows = assign_ids(accepted.where(F.col("target") == target), [F.col("seq").asc()], base, "photo_id")
            columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in _PHOTO_ROWS[table].fields]
            write_batch(rows.select(*columns), out, table, batch_id)

        profile = accepted.where(F.col("target") == "profile")
        first = profile.groupBy("upload_id", "photographer_id").agg(
            F.min_by(F.struct("photo_date", "path"), F.col("seq")).alias("__f")
        )
        write_batch(first.select("photographer_id", "__f.photo_date", "__f.path", "upload_id"), out, "profile_photo", batch_id)
        marks = accepted.where(F.col("target") == "delivery").select("upload_id", "purchase_id").distinct()
        write_batch(marks, out, "delivered_marks", batch_id)

    _run(log_stream(spark, location, "photo_upload", max_files_per_trigger).dropDuplicates(["seq"]), process, out)
    publish_tables(spark, upload_stream_tables(spark, location, out), location, f"{out}/store", whole=False)
    return upload_outcomes(spark, out)


def _current(spark: SparkSession, out: str) -> DataFrame:
    """(upload_id, batch_id) of each upload's newest outcome, when accepted."""
    newest = latest(read_batches(spark, out, "outcomes", _UPLOAD_OUTCOME), "upload_id")
    return newest.where(F.col("status") == changes.OK).select("upload_id", BATCH)


def upload_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return latest(read_batches(spark, out, "outcomes", _UPLOAD_OUTCOME), "upload_id").drop(BATCH)


def upload_stream_tables(spark: SparkSession, location: str, out: str) -> Tables:
    """The store with the stream's current photo rows and delivered flags applied."""
    t = load_tables(spark, location)
    current = _current(spark, out)
    rows = {}
    for table in ("delivered_photo", "portfolio_photo"):
        kept = read_batches(spark, out, table, _PHOTO_ROWS[table]).join(current, ["upload_id", BATCH], "left_semi")
        rows[table] = kept
    profiles = read_batches(spark, out, "profile_photo", _PROFILE_ROWS).join(current, ["upload_id", BATCH], "left_semi")
    chosen = (
        profiles.groupBy("photographer_id")
        .agg(F.max_by(F.struct("photo_date", "path"), F.col("upload_id")).alias("__p"))
        .select("photographer_id", "__p.photo_date", "__p.path")
    )
    marks = read_batches(spark, out, "delivered_marks", _MARKS).join(current, ["upload_id", BATCH], "left_semi")
    delivered = marks.select("purchase_id").distinct().withColumn("__now", F.lit(True))
    purchase = t.purchase.join(delivered, "purchase_id", "left").withColumn(
        "delivered", F.when(F.col("__now").isNotNull(), F.lit(True)).otherwise(F.col("delivered"))
    )
    profile = t.profile_photo.join(chosen.select("photographer_id"), "photographer_id", "left_anti").unionByName(
        typed(chosen, "profile_photo")
    )
    return t.append(delivered_photo=rows["delivered_photo"], portfolio_photo=rows["portfolio_photo"]).replace(
        purchase=typed(purchase, "purchase"), profile_photo=profile
    )
