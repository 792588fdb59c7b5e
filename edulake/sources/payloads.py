"""Statistical-API responses: acceptance, quarantine, records and the latest fetch.

A response row holds the whole HTTP body. It is accepted when the status is 200 and
the body is a JSON array of objects; each object is one record of flat text fields
(``V`` value, ``D1C``..``D5N`` dimension codes and names). Parsing runs on the
executors with ``from_json``; nothing is parsed on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_FIELDS = ("NC", "NN", "MC", "MN", "V", "D1C", "D1N", "D2C", "D2N", "D3C", "D3N", "D4C", "D4N", "D5C", "D5N")
RECORD_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS]))

#: A body is parsed twice: as the only field of the only element of an array, and as the only element
#: of an array. Text after the end of the body's own array breaks at least one of them, where alone it would be ignored.
_AS_FIELD = T.ArrayType(T.StructType([T.StructField("body", RECORD_SCHEMA)]))
_AS_ELEMENT = T.ArrayType(T.StringType())
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ACCEPTED_STATUS = 200


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once a row however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parsed_records(body: Column | str = "body") -> Column:
    """The body parsed as an array of records, or null when it does not parse."""
    b = F.col(body) if isinstance(body, str) else body
    field = F.from_json(F.concat(F.lit('[{"body":'), b, F.lit("}]")), _AS_FIELD, _STRICT)
    element = F.from_json(F.concat(F.lit("["), b, F.lit("]")), _AS_ELEMENT, _STRICT)
    return _once(
        F.struct(field.alias("field"), element.alias("element")),
        lambda both: F.when((F.size(both["field"]) == 1) & (F.size(both["element"]) == 1), F.get(both["field"], F.lit(0))["body"]),
    )


def is_array_of_objects(body: Column, parsed: Column) -> Column:
    """True when ``body`` is a JSON array whose every element is an object."""
    return (
        body.isNotNull()
        & body.rlike(r"^\s*\[")
        & parsed.isNotNull()
        & F.forall(parsed, lambda r: r.isNotNull())
    )


def with_acceptance(payloads: DataFrame) -> DataFrame:
    """Add ``records`` (parsed body), ``accepted`` and ``reason`` (null when accepted).

    reason is ``status`` for a status other than 200, else ``empty`` for a null or
    blank body, else ``unparsable`` when the body is not a JSON array of objects.
    """
    body = F.col("body")

    def rated(records: Column) -> Column:
        reason = (
            F.when(F.col("http_status") != ACCEPTED_STATUS, F.lit("status"))
            .when(body.isNull() | body.rlike(r"^\s*$"), F.lit("empty"))
            .when(~is_array_of_objects(body, records), F.lit("unparsable"))
        )
        return F.struct(records.alias("records"), reason.alias("reason"))

    # A small file of many long bodies is read by one task; parsing them takes far longer than moving them.
    tasks = payloads.sparkSession.sparkContext.defaultParallelism
    spread = payloads.repartition(tasks, "request_id").withColumn("__rated", _once(parsed_records("body"), rated))
    return spread.select(*payloads.columns, "__rated.records", "__rated.reason", F.col("__rated.reason").isNull().alias("accepted"))


RECORD_KEYS = ("request_id", "table_code", "url", "fetched_at")


def rejected_of(flagged: DataFrame) -> DataFrame:
    """The rejected rows of classified responses (see ``with_acceptance``), with the reason."""
    return flagged.filter(~F.col("accepted")).select("request_id", "url", "http_status", "reason")


def records_of(flagged: DataFrame, keep: tuple[str, ...] = RECORD_KEYS) -> DataFrame:
    """One row per record of the accepted classified responses; ``record_no`` is 0-based."""
    # A filter would be moved below the parsing, and parse every body once more.
    exploded = flagged.select(*keep, F.posexplode(F.when(F.col("accepted"), F.col("records"))).alias("record_no", "r"))
    return exploded.select(*keep, F.col("record_no").cast("int").alias("record_no"), *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS])


def quarantine(payloads: DataFrame) -> DataFrame:
    """Responses that cannot be used, each with its reason."""
    return rejected_of(with_acceptance(payloads))


def payload_records(payloads: DataFrame, keep: tuple[str, ...] = RECORD_KEYS) -> DataFrame:
    """One row per record of every accepted response; ``record_no`` is its 0-based position."""
    return records_of(with_acceptance(payloads), keep)


def latest_by_url(payloads: DataFrame) -> DataFrame:
    """Per url: fetch counts and the latest accepted fetch (greatest fetched_at, then request_id).

    A single aggregation with partial aggregation on every task, so a url fetched very
    many times costs no more than any other. A later failed fetch never wins because
    only accepted fetches compete.
    """
    flagged = with_acceptance(payloads)
    best = F.max(F.when(F.col("accepted"), F.struct("fetched_at", "request_id")))
    agg = flagged.groupBy("url").agg(
        F.max("table_code").alias("table_code"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("accepted").alias("accepted"),
        best.alias("best"),
    )
    return agg.select(
        "url",
        "table_code",
        "fetches",
        "accepted",
        F.col("best.request_id").alias("request_id"),
        F.col("best.fetched_at").alias("fetched_at"),
    )


def classified(payloads: DataFrame) -> DataFrame:
    """Every response without its body; ``reason`` is null when it is accepted."""
    return with_acceptance(payloads).select("request_id", "url", "fetched_at", "http_status", "reason")


def latest_records(records: DataFrame, responses: DataFrame) -> DataFrame:
    """The records of each url's latest accepted response, of which there may be none.

    ``responses`` are classified (see ``classified``). The choice is one aggregation over
    them; the records are then kept with a semi-join on ``request_id``, which spreads by fetch
    rather than by url, so a url with many fetches does not overload one task.
    """
    latest = responses.filter("reason is null").groupBy("url").agg(F.max(F.struct("fetched_at", "request_id")).alias("best"))
    return records.join(latest.select("best.request_id"), "request_id", "left_semi")
