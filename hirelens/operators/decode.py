"""Decoding canonical logs into typed events, and quarantining the rest.

The event table drives the work: the first topic picks the event, indexed
parameters come from the later topics, the rest from the data words.
Validity checks (topic count, payload shape, dynamic offsets, address
words, id range) run in the same pass and give the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions import abi
from hirelens.functions.events import DYNAMIC_TYPES, EVENTS, ID_PARAMS, head_words, indexed_count
from hirelens.sources.logs import LOG_COLUMNS, canonical, topic_list, watched

DECODED_COLUMNS = ["block_number", "log_index", "block_hash", "tx_hash", "block_timestamp",
                   "contract", "event_name", "fields"]


def _event_rows() -> list[tuple]:
    """One row per event: its name, what a log of it must hold, and where each parameter lies."""
    rows = []
    for name, topic0, params in EVENTS:
        topic_pos, head_pos, places = 0, 0, []
        for pname, ptype, indexed in params:
            if indexed:
                topic_pos += 1
            kind = ("hash" if ptype == "bytes32" or indexed and ptype in DYNAMIC_TYPES
                    else "int" if ptype == "int128"
                    else "uint" if ptype.startswith("uint") else ptype)
            places.append((pname, kind, indexed, topic_pos if indexed else head_pos, pname in ID_PARAMS))
            if not indexed:
                head_pos += 1
        rows.append((topic0, name, indexed_count(name), head_words(name), places))
    return rows


EVENT_SCHEMA = ("topic0 string, event_name string, n_indexed int, n_head int, "
                "places array<struct<name:string,kind:string,indexed:boolean,pos:int,is_id:boolean>>")


def _read_word(place: Column) -> Column:
    topic = F.lower(F.substr(F.get(F.col("_topics"), place["pos"]), F.lit(3), F.lit(abi.WORD)))
    word = F.when(place["indexed"], topic).otherwise(abi.data_word_at(F.col("_data"), place["pos"]))
    return F.struct(place["name"].alias("name"), place["kind"].alias("kind"), place["is_id"].alias("is_id"),
                    word.alias("word"))


def _find_content(p: Column) -> Column:
    """Add the byte offset and length of a string or bytes parameter; a null length if it lies outside the data."""
    offset = F.when(p["kind"].isin(*DYNAMIC_TYPES), abi.small_uint(p["word"]))
    length = F.when(offset + 32 <= F.col("_nbytes"), abi.small_uint(abi.word_at_byte(F.col("_data"), offset)))
    return F.struct(p["name"].alias("name"), p["kind"].alias("kind"), p["is_id"].alias("is_id"),
                    p["word"].alias("word"), offset.alias("offset"), length.alias("length"))


def _read_value(p: Column) -> Column:
    """A parameter's name and text, and what is wrong with it, if anything."""
    kind, word = p["kind"], p["word"]
    inside = F.coalesce(p["offset"] + 32 + p["length"] <= F.col("_nbytes"), F.lit(False))
    content = F.substr(F.col("_data"), F.lit(3) + (p["offset"] + 32) * 2, p["length"] * 2)
    fault = (F.when(kind.isin(*DYNAMIC_TYPES) & ~inside, "bad_data")
             .when((kind == "address") & ~abi.address_ok(word), "bad_address")
             .when(p["is_id"] & ~abi.fits_int64(word), "id_out_of_range"))
    text = (F.when(kind == "address", abi.address_of(word))
            .when(kind.isin("uint", "int"), abi.number_text(word, kind == "int"))
            .when(kind == "hash", abi.hex32_of(word))
            .when(inside & (kind == "string"), abi.utf8_text(content))
            .when(inside & (kind == "bytes"), F.concat(F.lit("0x"), content)))
    return F.struct(p["name"].alias("name"), text.alias("text"), fault.alias("fault"))


def _judge(params: Column) -> Column:
    """The first reason to reject a log, or its fields."""
    reason = (F.when(F.col("_ntopics") == 0, "no_topics")
              .when(F.col("event_name").isNull(), F.lit(None).cast("string"))
              .when(F.col("_ntopics") <= F.col("n_indexed"), "too_few_topics")
              .when(params.isNull(), "bad_data"))
    for fault in ("bad_data", "bad_address", "id_out_of_range"):
        reason = reason.when(F.array_contains(params["fault"], fault), fault)
    sound = ~F.exists(params, lambda p: p["fault"].isNotNull())
    return F.struct(reason.alias("reason"),
                    F.when(sound, F.map_from_arrays(params["name"], params["text"])).alias("fields"))


def classify(logs: DataFrame) -> DataFrame:
    """Canonical watched logs with ``event_name``, ``reason`` and (when valid) ``fields``.

    Each log meets its event's description (one row per event, broadcast: its
    size is set by the event list, not the data) and is decoded inside its
    row, so the dedupe's shuffle is the only one.
    """
    events = logs.sparkSession.createDataFrame(_event_rows(), EVENT_SCHEMA)
    topics = topic_list()
    prepared = canonical(watched(logs)).select(
        "*",
        topics.alias("_topics"),
        F.size(topics).alias("_ntopics"),
        F.lower(F.get(topics, 0)).alias("topic0"),
        F.lower(F.col("data")).alias("_data"),
        F.col("data").rlike("^0x([0-9a-fA-F]{64})*$").alias("_data_shape"),
        ((F.length("data") - 2) / 2).cast("bigint").alias("_nbytes"))
    typed = prepared.join(F.broadcast(events), "topic0", "left")
    complete = (F.col("_ntopics") > F.col("n_indexed")) & F.col("_data_shape") & (
        F.col("_nbytes") >= F.col("n_head") * 32)
    params = F.transform(F.transform(F.transform("places", _read_word), _find_content), _read_value)
    # Unpacked by a generator, so that later filters on the outcome don't decode the log again.
    outcome = F.inline(F.transform(F.array(F.when(complete, params)), _judge))
    return typed.select(*LOG_COLUMNS, "event_name", "_ntopics", outcome)


def decoded_events(classified: DataFrame) -> DataFrame:
    """Valid tracked events: one typed row per canonical log."""
    good = classified.where(F.col("event_name").isNotNull() & F.col("reason").isNull())
    return good.select(
        "block_number", "log_index", "block_hash", "tx_hash", "block_timestamp",
        F.lower(F.col("address")).alias("contract"), "event_name", "fields",
        F.col("_ntopics").alias("topic_count"))


def events_of(logs: DataFrame) -> DataFrame:
    """Decoded events (with topic counts) of raw logs: what the folds consume."""
    return decoded_events(classify(logs))


def decode_chain_logs(logs: DataFrame) -> DataFrame:
    """Each canonical tracked log as (envelope, event_name, fields map of text values)."""
    return decoded_events(classify(logs)).select(*DECODED_COLUMNS)


def rejected_logs(logs: DataFrame) -> DataFrame:
    """Watched-contract logs that cannot be decoded, with the first failing reason."""
    return rejected_logs_from(classify(logs))


def rejected_logs_from(classified: DataFrame) -> DataFrame:
    bad = classified.where(F.col("reason").isNotNull())
    return bad.select("address", "topics", "data", "tx_hash", "block_number", "block_hash",
                      "log_index", "removed", "block_timestamp", "reason")


# --- typed access for the folds ---------------------------------------------

def field(name: str) -> Column:
    return F.col("fields").getItem(name)


def field_long(name: str) -> Column:
    return field(name).try_cast("bigint")


def field_decimal(name: str) -> Column:
    """Exact amount; NULL from 10^38 up (beyond Spark's decimal range)."""
    return field(name).try_cast("decimal(38,0)")


def field_bytes(name: str) -> Column:
    return F.unhex(F.substr(field(name), F.lit(3)))


MAX_TIMESTAMP_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59 UTC


def field_seconds_ts(name: str) -> Column:
    secs = field(name).try_cast("bigint")
    return F.when(secs <= F.lit(MAX_TIMESTAMP_SECONDS), F.timestamp_seconds(secs))

