"""Downloads from a feed into a lake.

All of them work in two steps. Responses are first written to the fetch log, where they are parsed and those that give
no item are quarantined with a reason. Items are then loaded from the part of the log that the item table has not seen
yet. So a failed request never fails a job, a failed write does, and a stop between the steps costs no request.

With ``ids_per_write``, both steps are taken after every so many ids. Items can then be queried while the job runs, and
a stopped job repeats no logged request. Each portion logs the percentage done and the items per minute. The table
that results is the same for any portion size.
"""

import logging
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from itemlake.functions.numbers import micros_between, to_micros
from itemlake.jobs.progress import Progress
from itemlake.operators import coverage
from itemlake.operators.keys import filter_new_keys, first_per_key
from itemlake.operators.normalize import validate_responses
from itemlake.schemas import ID_RANGE_SCHEMA, RESPONSE_ORDER
from itemlake.scratch import materialize_measured, release
from itemlake.sources.commit import CommitMarker
from itemlake.sources.feed import Feed, IdSpan
from itemlake.sources.lake import (
    ACCEPTED,
    QUARANTINE,
    Lake,
    is_empty_response,
    extract_logged_items,
)

log = logging.getLogger(__name__)

STALE_AFTER = timedelta(minutes=15)
BACKFILL_MAX_ID_KEY = "backfill ceiling"


@dataclass(frozen=True)
class DownloadResult:
    """The items that a download stored, and the row of :func:`progress` afterwards."""

    added: DataFrame
    progress: Row


@dataclass(frozen=True)
class CatchUpResult:
    """The items that catching up stored, the id at which it began and how many ids lay ahead."""

    added: DataFrame
    resume_point: int
    n_requested: int


@dataclass(frozen=True)
class BackfillResult:
    """The recovered items, and the id ranges that are missing even so."""

    added: DataFrame
    still_missing: DataFrame


@dataclass(frozen=True)
class ResumeResult:
    """The items that resuming stored, the number of open jobs and how many of these had gone stale."""

    added: DataFrame
    n_open_jobs: int
    n_stale_jobs: int


class JobRun:
    """One run of a job, which lasts across stops until it is finished.

    All that is saved is the versions of the two tables when the run began. What it has to do follows from the items
    stored by then, and what it has done from the responses that it has logged since. Tables of ids to skip also have
    the ``bucket`` in which each is stored, so that a portion opens only its own partitions.
    """

    def __init__(self, lake: Lake, job: str):
        self.lake, self.job = lake, job
        log_commit = lake.fetch_log.commit()
        self._items_at_call = lake.items.commit().version
        now = {
            f"{job} began at items": self._items_at_call,
            f"{job} began at log": log_commit.version,
        }
        self._began = {
            name: log_commit.positions.get(name, number) for name, number in now.items()
        }
        self._items_at_start, self._log_at_start = self._began.values()
        lake.fetch_log.save_positions(self._began)

    def stored_before(self) -> DataFrame:
        stored = self.lake.items.read_versioned(with_bucket=True)
        return stored.filter(F.col("version") <= self._items_at_start).select(
            "id", "bucket"
        )

    def logged(self) -> DataFrame:
        since_start = self.lake.fetch_log.read_versioned(
            after=self._log_at_start, with_bucket=True
        )
        return since_start.filter(F.col("job") == self.job)

    def requested(self) -> DataFrame:
        return _select_request_ids(self.logged())

    def fetch(
        self,
        feed: Feed,
        span: IdSpan,
        ids_per_write: int | None,
        skip: DataFrame | None = None,
        store: bool = True,
    ) -> None:
        """Log the ids of ``span``, but for those in ``skip`` or logged before a stop, and ``store`` their items."""
        skip = self.requested() if skip is None else self.requested().union(skip)
        horizon_after = _build_watermark_lookup(
            feed, span, ids_per_write if store else None
        )
        reached = Progress("ids", span.size)
        for portion in span.portions(ids_per_write):
            responses = feed.fetch_span(
                portion, skip.filter(self.lake.items.between(*portion))
            )
            logged = log_responses(self.lake, responses, self.job)
            if store:
                load_items_to_watermark(self.lake, horizon_after(portion))
            reached.advance(portion.size, logged)

    def finish(self) -> DataFrame:
        """End the run, and return the items stored since it was last started."""
        self.lake.fetch_log.save_positions(dict.fromkeys(self._began))
        return self.lake.items.read_versioned(after=self._items_at_call).drop("version")


def download(
    lake: Lake, feed: Feed, reset: bool = False, ids_per_write: int | None = None
) -> DownloadResult:
    """Fetch every id of the feed's history that is neither stored nor known to be empty, and store the items.

    With ``reset``, all ids are fetched anew, and only when that has finished do the answers replace the whole
    item table.
    """
    span = feed.span()
    run = JobRun(lake, "reload" if reset else "download")
    if reset:
        run.fetch(feed, span, ids_per_write, store=False)
        whole_log = CommitMarker(lake.fetch_log.name, lake.fetch_log.commit().version)
        lake.items.replace(
            first_per_key(extract_logged_items(run.logged()), ["id"], RESPONSE_ORDER),
            whole_log,
        )
    else:
        answered = _select_request_ids(_get_unloaded_responses(lake)).union(
            _get_known_empty_ids(lake)
        )
        run.fetch(feed, span, ids_per_write, skip=run.stored_before().union(answered))
    added = run.finish()
    reached = progress(lake, span).collect()[0]
    log.info("progress: %s", reached.asDict())
    return DownloadResult(added, reached)


def catch_up(lake: Lake, feed: Feed, ids_per_write: int | None = None) -> CatchUpResult:
    """Fetch everything above the highest stored id. Holes below it are left to :func:`backfill`."""
    last_id = feed.span().last
    run = JobRun(lake, "catch-up")
    wanted = IdSpan(coverage.resume_point(run.stored_before()).first().next_id, last_id)
    log.info("resuming at id %d with %d ids to fetch", wanted.first, wanted.size)
    run.fetch(feed, wanted, ids_per_write)
    return CatchUpResult(run.finish(), wanted.first, wanted.size)


def backfill(
    lake: Lake, feed: Feed, retry_empty: bool = True, ids_per_write: int | None = None
) -> BackfillResult:
    """Ask again for the ids that are not stored, up to the highest stored one that no backfill added.

    An id that was empty may have been filled since, so these are included unless ``retry_empty`` is off. What is
    missing afterwards is published as the report ``missing_ranges``.
    """
    run = JobRun(lake, "backfill")
    ceiling = _get_backfill_max_id(run)
    skip = (
        run.stored_before()
        if retry_empty
        else run.stored_before().union(_get_known_empty_ids(lake))
    )
    empty = lake.empty_answers().filter(F.lit(not retry_empty))
    run.fetch(feed, IdSpan(1, ceiling), ids_per_write, skip)
    holes = coverage.missing_ranges(lake.items.read(), 1, ceiling, empty)
    return BackfillResult(run.finish(), lake.publish_report("missing_ranges", holes))


def resume(
    lake: Lake,
    feed: Feed,
    jobs: DataFrame,
    ids_per_write: int | None = None,
    now: datetime | None = None,
    stale_after: timedelta = STALE_AFTER,
) -> ResumeResult:
    """Finish a download that a table of id-range jobs describes: its pending jobs, and those gone stale in progress.

    ``now`` defaults to the last sign of life in the job table. An id is requested once even where jobs overlap. A
    range is recorded in the lake's ``finished_ranges`` once its rows are written, and is not fetched again.
    """
    finished = lake.table("finished_ranges", ID_RANGE_SCHEMA)
    present = F.lit(now) if now else jobs.agg(F.max("updated_at")).scalar()
    stale = (F.col("status") == "in_progress") & (
        micros_between(F.col("updated_at"), present) > to_micros(stale_after)
    )
    open_jobs, counted = materialize_measured(
        filter_new_keys(
            jobs.filter((F.col("status") == "pending") | stale),
            finished.read(),
            ID_RANGE_SCHEMA.names,
        ),
        n_open=F.count("*"),
        n_stale=F.count_if(F.col("status") != "pending"),
    )
    log.info(
        "took back %d stale jobs; %d jobs are open",
        counted["n_stale"],
        counted["n_open"],
    )
    run = JobRun(lake, "resume")
    requested = run.requested()
    span = _get_bounding_span(open_jobs)
    horizon_after = _build_watermark_lookup(feed, span, ids_per_write)
    reached = Progress("ids", span.size)
    for portion in _iter_overlapping_batches(open_jobs, span, ids_per_write):
        clipped = open_jobs.withColumns(
            {
                "start_id": F.greatest("start_id", F.lit(portion.first)),
                "end_id": F.least("end_id", F.lit(portion.last)),
            }
        )
        logged = log_responses(
            lake,
            feed.fetch_ranges(clipped, requested.filter(lake.items.between(*portion))),
            run.job,
        )
        if load_items_to_watermark(lake, horizon_after(portion)):
            finished.append(
                filter_new_keys(
                    open_jobs, finished.read(), ID_RANGE_SCHEMA.names
                ).filter(f"end_id <= {portion.last}")
            )
        reached.advance(IdSpan(span.first, portion.last).size - reached.done, logged)
    release(open_jobs)
    return ResumeResult(run.finish(), counted["n_open"], counted["n_stale"])


def fetch(
    lake: Lake,
    feed: Feed,
    first_id: int | None = None,
    last_id: int | None = None,
    ids: DataFrame | None = None,
    ids_per_write: int | None = None,
) -> DataFrame:
    """Only log the responses for a table of ``ids`` or an inclusive range, whose open ends are the feed's own.

    The result is read from the log, so using it requests nothing. The next download stores its items.
    """
    if ids is None:
        whole = feed.span() if first_id is None or last_id is None else None
        span = IdSpan(
            whole.first if first_id is None else first_id,
            whole.last if last_id is None else last_id,
        )
        run = JobRun(lake, f"fetch {first_id} to {last_id}")
        run.fetch(feed, span, ids_per_write, store=False)
    else:
        run = JobRun(
            lake,
            f"fetch set {ids.selectExpr('bit_xor(DISTINCT xxhash64(id))').first()[0]}",
        )
        wanted = filter_new_keys(ids, run.requested(), ["id"])
        ranges = wanted.selectExpr("id AS start_id", "id AS end_id")
        for portion in _iter_overlapping_batches(
            ranges, _get_bounding_span(ranges), ids_per_write
        ):
            log_responses(
                lake,
                feed.fetch_ids(wanted.filter(F.col("id").between(*portion))),
                run.job,
            )
    run.finish()
    return run.logged().drop("version", "bucket")


def log_responses(
    lake: Lake, responses: DataFrame, job: str, mark: CommitMarker | None = None
) -> DataFrame:
    """Validate responses, append them to the fetch log and return them as logged, also if the ``mark`` is a replay.

    This is the one action that requests and parses them.
    """
    shelf = F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINE)
    return lake.fetch_log.append(
        validate_responses(responses).withColumns({"job": F.lit(job), "shelf": shelf}),
        mark,
    )


def load_items_to_watermark(lake: Lake, horizon: int | None = None) -> bool:
    """Store, for each absent id, the earliest good response among those not loaded yet; tell whether none is left.

    With a ``horizon``, in epoch microseconds, only responses that finished earlier are taken, since one that is not
    fetched yet may precede the others.
    """
    whole_log = CommitMarker(lake.fetch_log.name, lake.fetch_log.commit().version)
    unloaded = _get_unloaded_responses(lake)
    if horizon is None:
        lake.items.append(
            first_per_key(
                lake.items.absent(extract_logged_items(unloaded)),
                ["id"],
                RESPONSE_ORDER,
            ),
            whole_log,
        )
        return True
    settled = extract_logged_items(unloaded).filter(
        F.col("finished_at") < F.timestamp_micros(F.lit(horizon))
    )
    lake.items.append(first_per_key(lake.items.absent(settled), ["id"], RESPONSE_ORDER))
    # The next load starts from the first write that still holds a waiting item.
    waiting_from = (
        lake.items.absent(unloaded.select("item.id", "version"))
        .agg(F.min("version"))
        .first()[0]
    )
    lake.items.save_positions(
        {whole_log.source: waiting_from - 1 if waiting_from else whole_log.position}
    )
    return waiting_from is None


def progress(lake: Lake, span: IdSpan) -> DataFrame:
    """One row that says how much of ``span`` the stored items and the empty answers account for."""
    return coverage.overall_progress(lake.items.read(), *span, lake.empty_answers())


def _get_backfill_max_id(run: JobRun) -> int:
    """A hole may be answered with an item far above it, which must not open new holes for the next backfill."""
    fetch_log = run.lake.fetch_log
    ceiling = fetch_log.position(BACKFILL_MAX_ID_KEY) or 0
    own = extract_logged_items(fetch_log.read().filter(F.col("job") == run.job))
    higher = filter_new_keys(
        run.stored_before().filter(F.col("id") > ceiling), own, ["id"]
    )
    ceiling = higher.agg(F.max("id")).first()[0] or ceiling
    fetch_log.save_positions({BACKFILL_MAX_ID_KEY: ceiling})
    return ceiling


def _select_request_ids(log_rows: DataFrame) -> DataFrame:
    return log_rows.select(F.col("request_id").alias("id"), "bucket")


def _get_known_empty_ids(lake: Lake) -> DataFrame:
    return _select_request_ids(
        lake.fetch_log.read_versioned(with_bucket=True).filter(is_empty_response())
    )


def _get_unloaded_responses(lake: Lake) -> DataFrame:
    """The good responses in the writes to the log that the item table has not got past."""
    loaded_to = lake.items.position(lake.fetch_log.name) or 0
    return lake.fetch_log.read_versioned(after=loaded_to, with_bucket=True).filter(
        F.col("shelf") == ACCEPTED
    )


def _build_watermark_lookup(
    feed: Feed, span: IdSpan, ids_per_write: int | None
) -> Callable[[IdSpan], int | None]:
    """How early a response for the ids after each portion can be dated. The feed is asked once for all portions."""
    finishes = (
        feed.earliest_finishes(span, ids_per_write)
        if ids_per_write and ids_per_write < span.size
        else {}
    )
    firsts = sorted(finishes)
    from_here_on = [
        None,
        *accumulate((finishes[first] for first in reversed(firsts)), min),
    ][::-1]
    return lambda portion: from_here_on[bisect_right(firsts, portion.last)]


def _get_bounding_span(ranges: DataFrame) -> IdSpan:
    first, last = (
        ranges.filter("start_id <= end_id")
        .agg(F.min("start_id"), F.max("end_id"))
        .first()
    )
    return IdSpan(1, 0) if first is None else IdSpan(first, last)


def _iter_overlapping_batches(
    ranges: DataFrame, span: IdSpan, ids_per_write: int | None
) -> Iterator[IdSpan]:
    """Those portions of ``span`` that overlap one of the ranges."""
    first = span.first
    while first <= span.last:
        yield (portion := next(IdSpan(first, span.last).portions(ids_per_write)))
        if portion.last == span.last:
            return
        wanted = max(
            _get_bounding_span(ranges.filter(F.col("end_id") > portion.last)).first,
            portion.last + 1,
        )
        first = wanted - (wanted - span.first) % ids_per_write
