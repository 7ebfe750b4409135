"""Writers for tables and streams.

One call serves a batch DataFrame and a streaming one: a batch is written at
once, a stream returns its started ``StreamingQuery``. Streams always carry a
checkpoint location so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators.records import shape_records
from tallyspark.sources.options import require, require_any


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def write_files(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    rebalance: bool = True,
    **options: str,
) -> StreamingQuery | None:
    """Write a table (given mode) or a stream (append, checkpointed) to a folder.

    A partitioned table write first asks for a rebalance on the partition
    columns, so each task writes few partition folders (no swarm of small
    files), while adaptive execution splits a partition value that holds a large
    share of the rows over several tasks and merges small ones.
    """
    require({"path": path}, ["path"], "file sink")
    if df.isStreaming:
        require({"checkpoint": checkpoint}, ["checkpoint"], "file stream sink")
        w = df.writeStream.format(format).outputMode("append").option("checkpointLocation", checkpoint).options(**options)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if query_name:
            w = w.queryName(query_name)
        return _trigger(w, trigger).start(path)
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    w = df.write.format(format).mode(mode).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return None


def write_jdbc(
    df: DataFrame,
    url: str | None = None,
    dbtable: str | None = None,
    mode: str = "append",
    key: list[str] | None = None,
    newest_by: list[str] | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    **options: str,
) -> StreamingQuery | None:
    """Write a table or a stream to a database table; ``url`` and ``dbtable`` are checked first.

    Pass ``createTableColumnTypes`` (for example ``"name VARCHAR(200)"``) to pick
    text types when Spark creates the table. Each task writes its own rows
    through its own connection.

    A stream needs ``key`` columns and a checkpoint: each micro-batch goes
    through :func:`insert_by_key`, so a replayed one adds nothing. With
    ``newest_by`` it goes through :func:`replace_by_key` and the table keeps the
    newest row of each key.
    """
    opts = {"url": url, "dbtable": dbtable, **options}
    require(opts, ["url", "dbtable"], "jdbc sink")
    if df.isStreaming:
        require({"key": key, "checkpoint": checkpoint}, ["key", "checkpoint"], "jdbc stream sink")

        def merge(batch: DataFrame, epoch_id: int) -> None:
            if newest_by:
                replace_by_key(batch, url, dbtable, key, newest_by, **options)
            else:
                insert_by_key(batch, url, dbtable, key, **options)

        return _trigger(df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), trigger).start()
    df.write.format("jdbc").mode(mode).options(**{k: str(v) for k, v in opts.items()}).save()
    return None


def insert_by_key(df: DataFrame, url: str, dbtable: str, key: list[str], **options: str) -> None:
    """Add the rows whose ``key`` the database table does not hold yet.

    Rows repeated in ``df`` count once. See :func:`_merge_in_database`.
    """
    _merge_in_database(df.dropDuplicates(key), url, dbtable, key, [], options)


def replace_by_key(df: DataFrame, url: str, dbtable: str, key: list[str], newest_by: list[str], **options: str) -> None:
    """Keep the newest row per ``key`` in a database table.

    A row is added where its key is new, and replaces the held row where it comes
    later by the columns ``newest_by``, compared one after another. So the table ends
    the same in whatever order rows arrive, and however often. Rows that agree in
    ``key`` and ``newest_by`` are taken to be copies. Columns of both must not be null.
    """
    require({"newest_by": newest_by}, ["newest_by"], "replace by key")
    rest = [c for c in df.columns if c not in key + newest_by]
    newest = df.groupBy(*key).agg(F.max(F.struct(*newest_by, *rest)).alias("newest"))
    _merge_in_database(newest.select(*key, "newest.*").select(*df.columns), url, dbtable, key, newest_by, options)


def _merge_in_database(df: DataFrame, url: str, dbtable: str, key: list[str], newest_by: list[str], options: dict[str, str]) -> None:
    """Merge rows of distinct keys into a table, without reading any of it back.

    The target is created with ``key`` as its primary key if it is missing. The rows
    are loaded in parallel into a table of their own. One transaction inside the
    database then removes the rows they outdate by ``newest_by``, if given, and adds
    those whose key is absent. Key columns must not be null. Any database error is
    raised, and leaves the target as it was.
    """
    spark = df.sparkSession
    fields = [T.StructField(f.name, f.dataType, f.nullable and f.name not in key + newest_by) for f in df.schema]
    write_jdbc(spark.createDataFrame([], T.StructType(fields)), url, dbtable, mode="ignore", **options)
    jvm = spark.sparkContext._jvm
    dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    settings = jvm.PythonUtils.toScalaMap({k: str(v) for k, v in options.items()})
    connect = dialect.createConnectionFactory(jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(url, dbtable, settings))
    incoming = f"{dbtable}_{uuid.uuid4().hex[:8]}"
    columns = ", ".join(dialect.quoteIdentifier(c) for c in df.columns)
    keys, order = ([dialect.quoteIdentifier(c) for c in names] for names in (key, newest_by))
    same = " AND ".join(f"{dbtable}.{c} = s.{c}" for c in keys)
    later = " OR ".join(" AND ".join([*(f"s.{c} = {dbtable}.{c}" for c in order[:i]), f"s.{last} > {dbtable}.{last}"]) for i, last in enumerate(order))
    connection = connect.apply(-1)
    try:
        statement = connection.createStatement()
        schema, _, name = dbtable.rpartition(".")
        names = {(cased(schema) or None, cased(name)) for cased in (str, str.upper, str.lower)}
        if not any(connection.getMetaData().getPrimaryKeys(None, s, n).next() for s, n in names):
            statement.execute(f"ALTER TABLE {dbtable} ADD PRIMARY KEY ({', '.join(keys)})")
        write_jdbc(df, url, incoming, mode="errorifexists", **options)
        try:
            connection.setAutoCommit(False)
            try:
                if later:
                    statement.execute(f"DELETE FROM {dbtable} WHERE EXISTS (SELECT 1 FROM {incoming} s WHERE {same} AND ({later}))")
                statement.execute(f"INSERT INTO {dbtable} ({columns}) SELECT {columns} FROM {incoming} s WHERE NOT EXISTS (SELECT 1 FROM {dbtable} WHERE {same})")
                connection.commit()
            except Exception:
                connection.rollback()
                raise
            finally:
                connection.setAutoCommit(True)
        finally:
            statement.execute(f"DROP TABLE {incoming}")
    finally:
        connection.close()


def check_kafka_sink_options(options: dict[str, str]) -> None:
    require(options, ["kafka.bootstrap.servers"], "kafka sink")
    require_any(options, ["topic"], "kafka sink")


def write_kafka(
    df: DataFrame,
    key_col: str | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    **options: str,
) -> StreamingQuery | None:
    """Publish rows as broker records (key bytes + JSON value). Needs the Kafka connector.

    If ``key_col`` is given the rows are shaped first; otherwise ``df`` must
    already hold ``key`` and ``value`` columns.
    """
    check_kafka_sink_options(options)
    shaped = shape_records(df, key_col) if key_col else df
    if shaped.isStreaming:
        require({"checkpoint": checkpoint}, ["checkpoint"], "kafka stream sink")
        w = shaped.writeStream.format("kafka").option("checkpointLocation", checkpoint).options(**options)
        return _trigger(w, trigger).start()
    shaped.write.format("kafka").options(**options).save()
    return None


def publish_snapshot(
    df: DataFrame,
    table: str,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    keep_seconds: float = 600,
    max_snapshots: int = 30,
) -> StreamingQuery:
    """Keep the whole result of an aggregating stream queryable by SQL as ``table``.

    Complete mode re-emits every group on each trigger. Each micro-batch writes
    its snapshot to a folder of its own below ``path`` (a shared folder), then
    points the persistent view ``table`` at it. A reader in any session resolves
    the view when it runs, so it always sees one whole snapshot. A batch replayed
    after a failure writes a new folder and leaves the one being read alone.

    A restart first points the view at the newest whole snapshot of ``path``, so
    the table answers at once, even with a new catalog and no new input.

    A snapshot is removed once a newer one has replaced it for ``keep_seconds``;
    set this above the longest read. At most ``max_snapshots`` exist at a time,
    however short the trigger: a batch that would add one more waits until the
    oldest has had its time. What arrives meanwhile goes into the next batch.
    Folders of earlier runs are never removed.
    """
    require({"table": table, "path": path, "checkpoint": checkpoint}, ["table", "path", "checkpoint"], "snapshot sink")
    if keep_seconds < 0 or max_snapshots < 2:
        raise ValueError("keep_seconds must not be negative and max_snapshots not below 2")
    base, run = path.rstrip("/"), uuid.uuid4().hex[:8]
    current: list[str] = []
    replaced: list[tuple[float, str]] = []

    def expire(spark: SparkSession, most: int) -> None:
        while replaced and (len(replaced) + len(current) > most or time.monotonic() - replaced[0][0] >= keep_seconds):
            replaced_at, oldest = replaced.pop(0)
            time.sleep(max(0.0, replaced_at + keep_seconds - time.monotonic()))
            _remove_folder(spark, oldest)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        expire(spark, max_snapshots - 1)
        target = f"{base}/batch={epoch_id}-{run}"
        batch.write.mode("overwrite").parquet(target)
        _show_snapshot(spark, table, target)
        replaced.extend((time.monotonic(), folder) for folder in current if folder != target)
        current[:] = [target]
        expire(spark, max_snapshots)

    newest = _newest_snapshot(df.sparkSession, base)
    if newest:
        _show_snapshot(df.sparkSession, table, newest)
    w = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName(query_name or table)
        .foreachBatch(publish)
    )
    return _trigger(w, trigger).start()


def _show_snapshot(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS SELECT * FROM parquet.`{folder}`")


def _newest_snapshot(spark: SparkSession, base: str) -> str | None:
    """The snapshot folder below ``base`` that was completed last, if there is one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/batch=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    done = max(files or [], key=lambda f: f.getModificationTime(), default=None)
    return done and done.getPath().getParent().toString()


def _remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` through the Hadoop file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def write(df: DataFrame, kind: str, **options) -> StreamingQuery | None:
    """Dispatch to the writer for ``kind`` (``file``, ``jdbc``, ``kafka`` or ``snapshot``)."""
    writers: dict[str, Callable[..., StreamingQuery | None]] = {
        "file": write_files,
        "jdbc": write_jdbc,
        "kafka": write_kafka,
        "snapshot": publish_snapshot,
    }
    if kind not in writers:
        raise ValueError(f"unknown sink type {kind!r}; expected one of {sorted(writers)}")
    return writers[kind](df, **options)
