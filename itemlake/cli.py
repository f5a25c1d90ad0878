"""Command-line interface: ``python -m itemlake COMMAND LAKE ...``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from itemlake import schemas
from itemlake.jobs import (
    browse,
    derive,
    download,
    load,
    queued_download,
    reports,
    search,
    thread_download,
)
from itemlake.operators.normalize import fetch_outcomes
from itemlake.operators.search import N_RESULTS
from itemlake.plans import (
    conversations,
    ingest,
    learning,
    monitoring,
    rankings,
    store,
    streams,
    text,
)
from itemlake.session import get_session
from itemlake.sources import dataset, sql_dump
from itemlake.sources.cursor import read_cursor, save_cursor
from itemlake.sources.feed import Feed, FeedUnavailable, RecordedFeed
from itemlake.sources.http_client import FeedClient
from itemlake.sources.jdbc import SqlItemTable
from itemlake.sources.lake import Lake
from itemlake.sources.live_feed import LiveFeed
from itemlake.sources.sqlite import get_table_class
from itemlake.sources.table import Table
from itemlake.streaming.analytics import (
    pair_replies,
    track_author_scores,
    track_term_counts,
)
from itemlake.streaming.ingest import (
    follow,
    keep_fetch_log,
    keep_items_current,
    store_new_items,
)
from itemlake.streaming.monitoring import (
    track_chunk_progress,
    track_fetch_health,
    track_worker_runs,
)
from itemlake.streaming.replay import read_parquet_stream

log = logging.getLogger(__name__)

IDS_PER_WRITE = 1_000_000
PASSWORD_VARIABLE = "ITEMLAKE_JDBC_PASSWORD"

# Maps each target table to its streaming job and input schema.
STREAMING_JOBS = {
    "fetch_log": (keep_fetch_log, schemas.RESPONSE_SCHEMA),
    "current_items": (keep_items_current, schemas.RESPONSE_SCHEMA),
    "fetch_health": (track_fetch_health, schemas.RESPONSE_SCHEMA),
    "chunk_progress": (track_chunk_progress, schemas.RESPONSE_SCHEMA),
    "worker_runs": (track_worker_runs, schemas.RESPONSE_SCHEMA),
    "term_counts": (track_term_counts, schemas.INCOMING_ITEM_SCHEMA),
    "author_scores": (track_author_scores, schemas.INCOMING_ITEM_SCHEMA),
    "reply_pairs": (pair_replies, schemas.INCOMING_ITEM_SCHEMA),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("itemlake").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    try:
        result = args.run(Lake(spark or get_session(), args.lake), args)
    except (FeedUnavailable, FileNotFoundError, load.BatchesRejected) as exc:
        log.error("%s", exc)
        return 1
    if result is not None:
        _write_or_show(result, args.output, args.rows)
    return 0


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`itemlake.plans`, keyed by name."""
    return {
        name: function
        for module in (
            store,
            ingest,
            monitoring,
            text,
            rankings,
            conversations,
            streams,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _download(lake: Lake, args: argparse.Namespace) -> None:
    """Download the feed's full history, or resume an interrupted download."""
    download.download(lake, _create_feed(lake, args), args.reset, args.ids_per_write)


def _catch_up(lake: Lake, args: argparse.Namespace) -> None:
    """Download all items above the highest stored id."""
    download.catch_up(lake, _create_feed(lake, args), args.ids_per_write)


def _backfill(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Backfill missing ids below the highest stored id, and list those still missing."""
    return download.backfill(
        lake, _create_feed(lake, args), not args.skip_empty, args.ids_per_write
    ).still_missing


def _resume(lake: Lake, args: argparse.Namespace) -> None:
    """Resume pending and stale jobs from a table of id ranges."""
    download.resume(
        lake,
        _create_feed(lake, args),
        _read_parquet(lake, args.jobs, schemas.JOB_CHUNK_SCHEMA),
        args.ids_per_write,
    )


def _queue(lake: Lake, args: argparse.Namespace) -> None:
    """Start or resume a download that tracks the status of each range in the download_queue table."""
    queued_download.download_by_queue(
        lake,
        _create_feed(lake, args),
        args.size,
        args.ranges_per_write,
        args.max_ranges,
    )


def _download_sql(lake: Lake, args: argparse.Namespace) -> None:
    """Start or resume a download into an SQL table, which can be queried during the load."""
    limits = args.size, args.ranges_per_write, args.max_ranges
    queued_download.download_to_sql(
        lake, _create_feed(lake, args), _create_sql_table(lake, args), *limits
    )


def _threads(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Download the full threads under the given ids, and list visited ids that have no item."""
    ids = _read_parquet(lake, args.ids, schemas.WATCHED_ID_SCHEMA).toDF("id")
    return thread_download.download_threads(lake, _create_feed(lake, args), ids).missing


def _fetch(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Fetch the given ids and record the responses in the fetch log, without storing items."""
    ids = (
        _read_parquet(lake, args.ids, schemas.WATCHED_ID_SCHEMA).toDF("id")
        if args.ids
        else None
    )
    return fetch_outcomes(
        download.fetch(
            lake,
            _create_feed(lake, args),
            args.first_id,
            args.last_id,
            ids,
            args.ids_per_write,
        )
    )


def _follow(lake: Lake, args: argparse.Namespace) -> None:
    """Stream new items from the feed into the lake."""
    feed = _create_feed(lake, args)
    if isinstance(feed, LiveFeed):
        query = follow(lake, feed, args.ids_per_write, args.every)
    else:
        responses = read_parquet_stream(
            lake.spark, args.feed, schemas.RESPONSE_SCHEMA, args.bytes_per_batch
        )
        query = store_new_items(responses, lake, args.every)
    query.awaitTermination()


def _stream(lake: Lake, args: argparse.Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in a directory."""
    job, input_schema = STREAMING_JOBS[args.table]
    job_kwargs = {}
    if job is track_term_counts:
        job_kwargs["key_terms"] = dataset.load(lake.spark, lake.root, "key_terms")
    elif job is pair_replies:
        job_kwargs["stored"] = lake.items.read()
    stream_df = read_parquet_stream(
        lake.spark, args.folder, input_schema, args.bytes_per_batch
    )
    job(stream_df, lake, every=args.every, **job_kwargs).awaitTermination()


def _progress(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show download progress over the feed's id range."""
    return download.progress(lake, _create_feed(lake, args).span())


def _report(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Download missing items and overwrite the yearly reports."""
    aliases = _read_parquet(lake, args.aliases, schemas.LANGUAGE_ALIAS_SCHEMA)
    return reports.download_and_report(
        lake, _create_feed(lake, args), aliases, args.ids_per_write
    )


def _load(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Load parsed items: insert new ones, append whole batches with primary key enforcement, or upsert."""
    write_fn = {
        "insert": load.append_new_items,
        "strict": load.append_batches,
        "upsert": load.refresh_items,
    }[args.mode]
    return write_fn(
        lake, _read_parquet(lake, args.incoming, schemas.INCOMING_ITEM_SCHEMA)
    )


def _load_json(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Insert new items from a directory of JSON Lines dumps, and list the rejected lines."""
    return load.load_json_lines(lake, args.folder).rejects


def _import_sql(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Insert new items from an SQL table, and list those whose kids column could not be parsed."""
    return load.merge_sql_rows(lake, _create_sql_table(lake, args).read_rows()).rejects


def _export_sql(lake: Lake, args: argparse.Namespace) -> None:
    """Export items to an SQL table, skipping those it already contains."""
    _create_sql_table(lake, args).export_items(lake.items.read())


def _export_dump(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Export items as PostgreSQL load files, and list the ids whose strings had NUL characters removed."""
    return sql_dump.export_dump(lake.items.read(), args.folder)


def _repair_kids(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Reconcile the kids lists with the parent references."""
    return derive.repair_kids(lake)


def _vocabulary(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Update the monthly counts for every token."""
    return derive.update_vocabulary(lake).read()


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    """Compact a table after many small writes or upserts, and list the paths it no longer references."""
    print(*Table.open(lake.spark, lake.path(args.table)).rewrite(), sep="\n")


def _search(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Index new items and list the top matches for each search term."""
    search.update_index(lake)
    return search.search_items(lake, args.terms, args.results).orderBy("term", "rank")


def _children(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show the direct children of an item."""
    return browse.get_children(lake.items.read_range, args.parent_id)


def _page(lake: Lake, args: argparse.Namespace) -> None:
    """Output the next page of items after a saved cursor, then advance the cursor."""
    cursor = read_cursor(lake.spark, args.cursor)
    page = browse.get_next_page(lake.items.read_range(cursor + 1), cursor, args.size)
    _write_or_show(page.items, args.output, args.size)
    save_cursor(lake.spark, args.cursor, page.next_cursor)


def _show(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show any table in the lake, such as items, fetch_health or reports/yearly_digest."""
    return Table.open(lake.spark, lake.path(args.table)).read()


def _sql(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL against the "items" view."""
    return browse.run_sql(lake.items.read(), args.statement)


def _query(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a lake or a dataset directory."""
    query = get_named_queries()[args.name]
    if args.model_path and "model_path" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} has no model to keep")
    return query(
        lake.spark,
        lake.root,
        **({"model_path": args.model_path} if args.model_path else {}),
    )


def _write_or_show(df: DataFrame, output_path: str | None, n_rows: int) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(n_rows, truncate=80)


def _read_parquet(lake: Lake, path: str, schema: StructType) -> DataFrame:
    return lake.spark.read.schema(schema).parquet(path)


def _create_feed(lake: Lake, args: argparse.Namespace) -> Feed:
    if args.feed.startswith(("http://", "https://")):
        return LiveFeed(
            lake.spark,
            FeedClient(args.feed, args.concurrency, args.delay, args.timeout),
        )
    return RecordedFeed(
        _read_parquet(lake, args.feed, schemas.RESPONSE_SCHEMA),
        "latest" if getattr(args, "reset", False) else "all",
    )


def _create_sql_table(lake: Lake, args: argparse.Namespace) -> SqlItemTable:
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    properties = {name: value for name, value in credentials.items() if value}
    return get_table_class(args.url)(
        lake.spark,
        args.url,
        args.table,
        args.connections,
        args.author_column,
        properties,
    )


def _build_parser() -> argparse.ArgumentParser:
    common_options = argparse.ArgumentParser(add_help=False)
    common_options.add_argument("lake", help="folder of the lake")
    common_options.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    common_options.add_argument("--rows", type=int, default=20, help="rows to show")
    common_options.add_argument("--quiet", action="store_true", help="log no progress")

    feed_options = argparse.ArgumentParser(add_help=False)
    feed_options.add_argument(
        "feed",
        help="base URL of the live feed, or a Parquet table of recorded responses",
    )
    feed_options.add_argument(
        "--concurrency",
        type=int,
        default=FeedClient.concurrency,
        help="open requests per task",
    )
    feed_options.add_argument(
        "--delay",
        type=float,
        default=FeedClient.delay,
        help="seconds to rest after each request",
    )
    feed_options.add_argument(
        "--timeout",
        type=float,
        default=FeedClient.timeout,
        help="seconds to wait for an answer",
    )

    download_options = argparse.ArgumentParser(add_help=False, parents=[feed_options])
    download_options.add_argument(
        "--ids-per-write",
        type=int,
        default=IDS_PER_WRITE,
        help="ids between two restart points",
    )

    queue_options = argparse.ArgumentParser(add_help=False, parents=[feed_options])
    queue_options.add_argument(
        "--size", type=int, default=queued_download.CHUNK_SIZE, help="ids in a range"
    )
    queue_options.add_argument(
        "--ranges-per-write", type=int, default=queued_download.RANGES_PER_WRITE
    )
    queue_options.add_argument(
        "--max-ranges", type=int, help="stop after completing this many"
    )

    stream_options = argparse.ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--every",
        help='an interval such as "30 seconds"; by default, catch up once and stop',
    )
    stream_options.add_argument(
        "--bytes-per-batch",
        type=int,
        help="split a folder's backlog into batches of this size",
    )

    db_options = argparse.ArgumentParser(add_help=False)
    db_options.add_argument(
        "url", help="JDBC URL, or sqlite:PATH for a file that all executors share"
    )
    db_options.add_argument("--table", default=SqlItemTable.name)
    db_options.add_argument(
        "--user", help=f"the password is taken from {PASSWORD_VARIABLE}"
    )
    db_options.add_argument("--connections", type=int, default=SqlItemTable.connections)
    db_options.add_argument(
        "--author-column",
        default=SqlItemTable.author_column,
        help='"by" in some tables',
    )

    parser = argparse.ArgumentParser(
        prog="itemlake", description="Collect a discussion forum and analyse it."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_options, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("download", _download, download_options).add_argument(
        "--reset", action="store_true", help="replace all items"
    )
    add_command("catch-up", _catch_up, download_options)
    backfill_parser = add_command("backfill", _backfill, download_options)
    backfill_parser.add_argument(
        "--skip-empty", action="store_true", help="trust empty answers"
    )
    add_command("resume", _resume, download_options).add_argument(
        "jobs", help="Parquet table of jobs"
    )
    add_command("queue", _queue, queue_options)
    add_command("download-sql", _download_sql, queue_options, db_options)
    add_command("threads", _threads, feed_options).add_argument(
        "ids", help="Parquet table with the column item_id"
    )
    fetch_parser = add_command("fetch", _fetch, download_options)
    fetch_parser.add_argument("--first-id", type=int)
    fetch_parser.add_argument("--last-id", type=int)
    fetch_parser.add_argument("--ids", help="Parquet table with the column item_id")
    add_command("follow", _follow, download_options, stream_options)
    stream_parser = add_command("stream", _stream, stream_options)
    stream_parser.add_argument("table", choices=list(STREAMING_JOBS))
    stream_parser.add_argument("folder")
    add_command("progress", _progress, feed_options)
    add_command("report", _report, download_options).add_argument(
        "aliases", help="Parquet table of language aliases"
    )
    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "incoming", help="Parquet table of items with arrival_id and batch_id"
    )
    load_parser.add_argument(
        "--mode", choices=["insert", "strict", "upsert"], default="insert"
    )
    add_command("load-json", _load_json).add_argument("folder")
    add_command("import-sql", _import_sql, db_options)
    add_command("export-sql", _export_sql, db_options)
    add_command("export-dump", _export_dump).add_argument("folder")
    add_command("repair-kids", _repair_kids)
    add_command("vocabulary", _vocabulary)
    add_command("compact", _compact).add_argument("--table", default="items")
    search_parser = add_command("search", _search)
    search_parser.add_argument(
        "terms",
        nargs="*",
        help="words or phrases; with none, only the index is brought up to date",
    )
    search_parser.add_argument(
        "--results", type=int, default=N_RESULTS, help="items per term"
    )
    add_command("children", _children).add_argument("parent_id", type=int)
    page_parser = add_command("page", _page)
    page_parser.add_argument("cursor", help="file that holds the last id handed out")
    page_parser.add_argument("--size", type=int, default=browse.PAGE_SIZE)
    add_command("show", _show).add_argument("table")
    add_command("sql", _sql).add_argument("statement")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--model-path",
        help="new folder in which to keep the model that the query trains",
    )
    return parser
