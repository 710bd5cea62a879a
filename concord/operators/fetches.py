"""Landed profile-service responses: accept or reject each attempt, pick each company's winner.

An attempt is one row of the landing table.  Exact copies share a
``fetch_id``; every result below counts such copies once.  A company may have
many attempts -- one busy company can own a large share of all rows, mostly
rate-limited ones -- so per-company results are aggregates with map-side
partial aggregation, which collapses a hot company to one row per input
partition before the shuffle.  No per-company window or collect is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.functions.json import (
    field_text,
    framed,
    has_field,
    is_json_text,
    is_object,
    items_array,
    kept_history,
    unframed,
)
from concord.operators.ordered import numbered_changes
from concord.schemas import LIVE_STATUS_LIMIT

KEY = "company_number"
ACCEPTED = "accepted"

# Rejection reasons, in the order the checks are applied; an attempt gets the first that fails.
REJECTION_REASONS = (
    "transport_failure",  # no HTTP status for the profile request
    "profile_http_status",  # profile status other than 200
    "profile_not_json",  # profile body missing or not valid JSON (a repeated key included)
    "profile_not_object",  # profile JSON is not an object
    "status_too_long",  # profile company_status is text over the live column's limit
    "history_missing",  # no filing-history body
    "history_not_json",  # filing-history body not valid JSON
    "items_not_array",  # history object whose items value is not an array (JSON null included)
    "item_not_object",  # an element of items is not an object
)


def evaluate_once(df: DataFrame, keep: list[str], exprs: list[Column]) -> DataFrame:
    """``keep`` columns plus ``exprs``, with ``exprs`` evaluated exactly once per row.

    Catalyst pushes filters below projections and inlines the projected
    expressions into them, so a filter on a value derived from parsed JSON
    would parse each body again for the filter and once more for the output.
    Generator output is a boundary that filters cannot cross, so emitting
    the values through ``inline`` of a one-element array pins their
    evaluation to this step.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def _parsed(fetches: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Attempt columns (and those in ``also``) plus the two bodies parsed to VARIANT and the history's items array, each once.

    Bodies of attempts whose profile request did not return 200 are never
    parsed: those attempts are rejected on their status alone (rate-limited
    retries of a busy company make up many such rows).
    """
    ok = F.col("profile_status") == 200
    keep = ["fetch_id", KEY, "fetched_at", "profile_status", "history_body", *also]
    arrays = evaluate_once(
        fetches,
        keep,
        [F.when(ok, framed("profile_body")).alias("profile"), F.when(ok, framed("history_body")).alias("history")],
    )
    parsed = evaluate_once(
        arrays, keep, [unframed(F.col("profile")).alias("profile"), unframed(F.col("history")).alias("history")]
    )
    return evaluate_once(
        parsed,
        [*keep, "profile", "history"],
        [items_array(F.col("history")).alias("items")],
    )


def rejection_reason(
    profile_status: Column, profile: Column, history_body: Column, history: Column, items: Column
) -> Column:
    """The first failing check of an attempt, or NULL when it is accepted (``items``: the history's items array)."""
    status_value = F.try_variant_get(profile, "$.company_status", "variant")
    status_text = field_text(profile, "$.company_status")
    r = REJECTION_REASONS
    return (
        F.when(profile_status.isNull(), F.lit(r[0]))
        .when(profile_status != 200, F.lit(r[1]))
        .when(profile.isNull(), F.lit(r[2]))
        .when(~is_object(profile), F.lit(r[3]))
        .when(is_json_text(status_value) & (F.length(status_text) > LIVE_STATUS_LIMIT), F.lit(r[4]))
        .when(history_body.isNull(), F.lit(r[5]))
        .when(history.isNull(), F.lit(r[6]))
        .when(is_object(history) & has_field(history, "$.items") & items.isNull(), F.lit(r[7]))
        .when(F.coalesce(F.exists(items, lambda x: ~is_object(x)), F.lit(False)), F.lit(r[8]))
    )


def classify(fetches: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """fetch_id, company_number, fetched_at, reason (NULL if accepted), profile, history, items, and the columns in ``also``.

    A narrow, map-only step: nothing is shuffled and copies are kept.  Each
    body is parsed once, its items array extracted once and the reason
    computed once, whatever filters follow.
    """
    parsed = _parsed(fetches, also)
    reason = rejection_reason(
        F.col("profile_status"), F.col("profile"), F.col("history_body"), F.col("history"), F.col("items")
    )
    keep = ["fetch_id", KEY, "fetched_at", "profile", "history", "items", *also]
    return evaluate_once(parsed, keep, [reason.alias("reason")]).select(
        "fetch_id", KEY, "fetched_at", "reason", "profile", "history", "items", *also
    )


def outcomes(classified: DataFrame) -> DataFrame:
    """One row per distinct classified attempt: fetch_id, company_number, fetched_at, outcome.

    Exact copies are removed with a DISTINCT over the narrow columns after
    classification, so the shuffle carries no response bodies.
    """
    outcome = F.coalesce(F.col("reason"), F.lit(ACCEPTED))
    return classified.select("fetch_id", KEY, "fetched_at", outcome.alias("outcome")).distinct()


def attempt_outcomes(fetches: DataFrame) -> DataFrame:
    """One row per distinct attempt: fetch_id, company_number, fetched_at, outcome ('accepted' or a reason)."""
    return outcomes(classify(fetches))


def rejections(classified: DataFrame) -> DataFrame:
    """Distinct rejected attempts of a classified frame, with their reasons."""
    return (
        outcomes(classified)
        .where(F.col("outcome") != ACCEPTED)
        .select("fetch_id", KEY, "fetched_at", F.col("outcome").alias("reason"))
    )


def rejected_fetches(fetches: DataFrame) -> DataFrame:
    """Every distinct attempt that cannot become a live row, with the first reason it fails."""
    return rejections(classify(fetches))


def live_record_columns() -> list[Column]:
    """The stored live columns built from an accepted attempt's ``profile`` and ``items``."""
    return [
        field_text(F.col("profile"), "$.company_status").alias("company_status"),
        F.col("profile").alias("profile_data"),
        kept_history(F.col("items")).alias("filing_history"),
    ]


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Per company, the fetch_id of its latest accepted attempt (greatest fetched_at, then fetch_id).

    ``attempts`` are narrow rows with their outcome, so no document is
    shuffled to find the winners.
    """
    latest = attempts.where(F.col("outcome") == ACCEPTED).groupBy(KEY).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("w"))
    return latest.select(KEY, "w.fetch_id")


def records_of(fetches: DataFrame, winners: DataFrame) -> DataFrame:
    """The live record of each attempt in ``winners`` (fetch_id), which are known to be accepted.

    Only their bodies are read on, parsed and kept; of an attempt that landed
    twice, one copy.
    """
    ok = fetches.where(F.col("profile_status") == 200)
    kept = ok.join(winners.select("fetch_id"), "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    parsed = _parsed(kept)
    return parsed.select("fetch_id", KEY, "fetched_at", *live_record_columns())


def accepted_records(fetches: DataFrame) -> DataFrame:
    """fetch_id, company_number, fetched_at and the live record, for every accepted attempt (copies kept).

    Only attempts with HTTP 200 can be accepted; that filter reaches the
    Parquet scan before any body is parsed.
    """
    return records(classify(fetches.where(F.col("profile_status") == 200)))


def records(classified: DataFrame) -> DataFrame:
    """The live record of every accepted attempt of a classified frame (copies kept)."""
    return classified.where(F.col("reason").isNull()).select(
        "fetch_id", KEY, "fetched_at", *live_record_columns()
    )


def accepted_live_records(fetches: DataFrame) -> DataFrame:
    """One row per distinct accepted attempt with the record it would store.

    Copies are dropped on the raw landing rows (a shuffle on fetch_id, which
    is evenly spread) before parsing, so each body is parsed once.
    """
    raw = fetches.where(F.col("profile_status") == 200).repartition("fetch_id").dropDuplicates(["fetch_id"])
    return accepted_records(raw)


def live_merge_preview(live: DataFrame, fetches: DataFrame) -> DataFrame:
    """What merging ``fetches`` into the stored live table would do, per company with an accepted attempt.

    company_number, change ('added' when the company has no stored row,
    else 'replaced'), status_before, status_after, status_changed (NULL-safe),
    and the fetch_id and fetched_at of the attempt that would be applied.
    Winners are chosen per company, without their documents, before the join
    with the stored keys, so the join sees one narrow row per company.
    """
    attempt = F.struct("fetched_at", "fetch_id", "company_status")
    winners = accepted_records(fetches).groupBy(KEY).agg(F.max(attempt).alias("w")).select(KEY, "w.*")
    stored = live.select(KEY, F.col("company_status").alias("status_before"), F.lit(True).alias("_stored"))
    joined = winners.join(stored, KEY, "left")
    return joined.select(
        KEY,
        F.when(F.col("_stored").isNull(), F.lit("added")).otherwise(F.lit("replaced")).alias("change"),
        "status_before",
        F.col("company_status").alias("status_after"),
        (~F.col("status_before").eqNullSafe(F.col("company_status"))).alias("status_changed"),
        "fetch_id",
        "fetched_at",
    )


def latest_fetch_per_company(fetches: DataFrame) -> DataFrame:
    """For companies with an accepted attempt: the winning fetch_id/fetched_at and attempt counts."""
    attempts = attempt_outcomes(fetches)
    accepted = F.col("outcome") == ACCEPTED
    per_company = attempts.groupBy(KEY).agg(
        F.max(F.when(accepted, F.struct("fetched_at", "fetch_id"))).alias("w"),
        F.count_if(accepted).alias("accepted_attempts"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return per_company.where(F.col("accepted_attempts") > 0).select(
        KEY,
        F.col("w.fetch_id").alias("fetch_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("accepted_attempts").cast("bigint").alias("accepted_attempts"),
        F.col("attempts").cast("bigint").alias("attempts"),
    )


def fetch_outcome_counts(fetches: DataFrame) -> DataFrame:
    """Distinct attempts and distinct companies per outcome."""
    return (
        attempt_outcomes(fetches)
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
            F.count_distinct(KEY).cast("bigint").alias("companies"),
        )
    )


def snapshot_fetch_status(register: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per register company: attempts, accepted attempts, outcome and the last rejection reason.

    Attempts are summarised per company first (partial aggregation), then the
    one-row-per-company summary is joined to the register, so the join never
    sees a hot key's raw rows.
    """
    attempts = attempt_outcomes(fetches)
    per_company = attempts.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == ACCEPTED).alias("accepted_attempts"),
        F.max(F.struct("fetched_at", "fetch_id", "outcome")).alias("last"),
    )
    joined = register.select(KEY).join(per_company, KEY, "left")
    n = F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint")
    acc = F.coalesce(F.col("accepted_attempts"), F.lit(0)).cast("bigint")
    outcome = F.when(acc > 0, F.lit(ACCEPTED)).when(n > 0, F.lit("rejected")).otherwise(F.lit("not_fetched"))
    return joined.select(
        KEY,
        n.alias("attempts"),
        acc.alias("accepted_attempts"),
        outcome.alias("outcome"),
        F.when((acc == 0) & (n > 0), F.col("last.outcome")).alias("last_reason"),
    )


def live_status_timeline(fetches: DataFrame) -> DataFrame:
    """Every accepted attempt with its company's status before it, in fetch order.

    change_no counts the changes of status so far.  Missing statuses equal each
    other and differ from any text.  Only accepted attempts are ordered, by their
    narrow columns, and a company with very many of them is ordered by many tasks.
    """
    accepted = accepted_records(fetches).select(KEY, "fetch_id", "fetched_at", "company_status").distinct()
    return numbered_changes(accepted, KEY, ["fetched_at", "fetch_id"], "company_status").withColumnRenamed("previous", "previous_status")
