"""The services that agents offer in registration files stored on chain, as base64 data links."""

from __future__ import annotations

import base64
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINK = r"(?is)^\s*data:application/json;base64,(.*?)\s*$"
FILE = "reason string, agent_name string, services array<struct<service_name:string,endpoint:string>>"


def _read_file(encoded: Column) -> Column:
    """A file's agent name and services, or the reason why it can't be read."""
    def text(entry, key):
        value = entry.get(key) if isinstance(entry, dict) else None
        # Half of a surrogate pair has no UTF-8 form and becomes U+FFFD.
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None

    def refuse(constant):
        raise ValueError(constant)

    def read(link):
        try:
            raw = base64.b64decode(link, validate=True)
        except ValueError:
            return "bad_base64", None, None
        try:
            content = raw.decode("utf-8")
        except UnicodeDecodeError:
            return "bad_utf8", None, None
        try:  # numbers are never used, and Python refuses very long ones
            content = json.loads(content, parse_int=len, parse_constant=refuse)
        except (ValueError, RecursionError):
            return "bad_json", None, None
        if not isinstance(content, dict):
            return "not_an_object", None, None
        services = content.get("services")
        if services is not None and not isinstance(services, list):
            return "bad_services", None, None
        return None, text(content, "name"), [
            {"service_name": text(s, "name"), "endpoint": text(s, "endpoint")} for s in services or []]

    def read_all(links: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read(link) for link in links], columns=["reason", "agent_name", "services"])

    return F.pandas_udf(read_all, FILE)(encoded)


def registration_files(agents: DataFrame) -> DataFrame:
    """(agent_id, file) for agents whose link holds their registration file; other links are left out."""
    held = agents.where(F.col("agent_uri").rlike(LINK))
    return held.select("agent_id", _read_file(F.regexp_extract("agent_uri", LINK, 1)).alias("file"))


def registered_services(files: DataFrame) -> DataFrame:
    """One row per service of the readable files, in the files' order."""
    return (files.select("agent_id", "file.agent_name", F.posexplode("file.services").alias("position", "service"))
            .select("agent_id", (F.col("position") + 1).alias("position"), "agent_name", "service.service_name",
                    "service.endpoint"))


def unreadable_files(files: DataFrame) -> DataFrame:
    """The agents whose registration file can't be read, with the reason."""
    return files.where(F.col("file.reason").isNotNull()).select("agent_id", "file.reason")
