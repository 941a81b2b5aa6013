"""The log index in plain Python: decodes raw logs word by word and applies them one after the other."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from hirelens.functions.events import EVENTS, ID_PARAMS, WATCHED_CONTRACTS

ZERO = "0x" + "0" * 40
STATUS = {"JobFunded": "Funded", "JobSubmitted": "Submitted", "JobCompleted": "Completed", "JobRejected": "Rejected",
          "JobExpired": "Expired"}
SETTLED = {"JobCompleted": ("completed", "evaluator"), "JobRejected": ("rejected", "rejector"),
           "JobExpired": ("expired", None)}
PAID = {"PaymentReleased": ("payment_released", "provider"), "EvaluatorFeePaid": ("evaluator_fee", "evaluator"),
        "Refunded": ("refund", "client")}
LAST_SECOND = 253_402_300_799  # of the year 9999


def decode(topics: list[str], data: str) -> tuple[str, dict] | None:
    """An event's name and parameters, or None for other events and damaged logs."""
    event = next((e for e in EVENTS if topics and e[1] == topics[0].lower()), None)
    if event is None or not re.fullmatch("0x([0-9a-fA-F]{64})*", data):
        return None
    name, _, params = event
    content, found = bytes.fromhex(data[2:]), {}
    words = iter([content[at:at + 32] for at in range(0, len(content), 32)])
    indexed = iter([bytes.fromhex(topic[2:]) for topic in topics[1:]])
    for param, kind, in_topic in params:
        word = next(indexed if in_topic else words, None)
        if word is None:
            return None
        number = int.from_bytes(word, signed=kind == "int128")
        if kind in ("string", "bytes") and not in_topic:
            if number + 32 > len(content):
                return None
            size = int.from_bytes(content[number:number + 32])
            value = content[number + 32:number + 32 + size]
            if len(value) < size:
                return None
            found[param] = value.decode(errors="replace") if kind == "string" else value
        elif kind == "address":
            if number >> 160:
                return None
            found[param] = "0x" + word[12:].hex()
        elif kind in ("string", "bytes", "bytes32"):
            found[param] = "0x" + word.hex()
        else:
            if param in ID_PARAMS and number >= 1 << 63:
                return None
            found[param] = number
    return name, found


def amount(value: int) -> int | None:
    return value if abs(value) < 10 ** 38 else None


class Replay:
    """Tables as dictionaries by key or lists of rows, and what each feed would have sent."""

    def __init__(self, tables: dict[str, list[dict]]):
        def keyed(name: str, *key: str) -> dict:
            return {tuple(row[k] for k in key): dict(row) for row in tables[name]}

        self.agents = keyed("agents", "agent_id")
        self.agent_metadata = keyed("agent_metadata", "agent_id", "metadata_key")
        self.feedback = keyed("feedback", "agent_id", "client_address", "feedback_index")
        for row in self.feedback.values():
            row["value_double"] = None if row["value"] is None else float(row["value"])
        self.validations = keyed("validations", "request_hash")
        self.jobs = keyed("jobs", "job_id")
        self.histories = {name: [dict(row) for row in tables[name]] for name in (
            "feedback_responses", "job_submissions", "job_settlements", "job_payments")}
        self.feeds: dict[str, list[tuple]] = defaultdict(list)

    def table(self, name: str) -> list[dict]:
        return self.histories[name] if name in self.histories else list(getattr(self, name).values())

    def apply_all(self, logs: list[dict]) -> None:
        removed = {(log["block_hash"], log["log_index"]) for log in logs if log["removed"]}
        once = {(log["block_hash"], log["log_index"]): log for log in logs
                if log["address"].lower() in WATCHED_CONTRACTS}
        for key, log in sorted(once.items(), key=lambda x: (x[1]["block_number"], x[1]["log_index"])):
            topics = log["topics"].split(",") if log["topics"] else []
            event = decode(topics, log["data"]) if key not in removed else None
            if event:
                self.apply(*event, log, len(topics))

    def apply(self, name: str, f: dict, log: dict, topics: int) -> None:
        at, place = log["block_timestamp"], (log["block_number"], log["log_index"])
        mined = {"tx_hash": log["tx_hash"], "block_number": log["block_number"], "created_at": at}
        agent_id = f.get("agentId", f.get("tokenId"))
        if name == "Registered" and (agent_id,) not in self.agents:
            self.agents[agent_id,] = {"agent_id": agent_id, "first_seen_at": at}
            self.feeds["new_agent_feed"].append((agent_id, f["owner"], f["agentURI"], at))
        agent, job = self.agents.get((agent_id,)), self.jobs.get((f.get("jobId"),))
        if name in ("Registered", "URIUpdated", "Transfer"):
            if agent and (name != "Transfer" or topics >= 4 and f["from"] != ZERO):
                agent.update({"owner_address": f.get("owner", f.get("to", agent.get("owner_address"))), "updated_at": at,
                              "agent_uri": f.get("agentURI", f.get("newURI", agent.get("agent_uri")))})
                self.feeds["agent_update_feed"].append(
                    (agent_id, *place, name, agent["owner_address"], agent["agent_uri"], at))
        elif name == "MetadataSet" and agent:
            self.agent_metadata[agent_id, f["metadataKey"]] = {
                "agent_id": agent_id, "metadata_key": f["metadataKey"], "metadata_value": f["metadataValue"], "updated_at": at}
        elif name in ("NewFeedback", "FeedbackRevoked", "ResponseAppended"):
            self._feedback(name, f, log, mined, agent)
        elif name == "ValidationRequest" and agent and (f["requestHash"],) not in self.validations:
            self.validations[f["requestHash"],] = {
                "request_hash": f["requestHash"], "validator_address": f["validatorAddress"], "agent_id": agent_id,
                "request_uri": f["requestURI"], "requested_at": at}
        elif name == "ValidationResponse" and (f["requestHash"],) in self.validations:
            self.validations[f["requestHash"],].update(
                response=f["response"], response_uri=f["responseURI"], response_hash=f["responseHash"], tag=f["tag"],
                responded_at=at)
        elif name == "JobCreated" and not job:
            seconds = f["expiredAt"]
            expired = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds) if seconds <= LAST_SECOND else None
            hired = None if f["provider"] == ZERO else f["provider"]
            self.jobs[f["jobId"],] = {
                "job_id": f["jobId"], "client": f["client"], "provider": hired, "evaluator": f["evaluator"],
                "hook": None if f["hook"] == ZERO else f["hook"], "budget": 0, "expired_at": expired, "status": "Open",
                "created_at": at, "updated_at": at}
            self.feeds["new_job_feed"].append((f["jobId"], f["client"], hired, f["evaluator"], expired, at))
            self.feeds["job_status_feed"].append((f["jobId"], *place, None, "Open", 0, at))
        elif job and name != "JobCreated":
            self._job(name, f, job, place, mined)

    def _feedback(self, name: str, f: dict, log: dict, mined: dict, agent: dict | None) -> None:
        key = f["agentId"], f["clientAddress"], f["feedbackIndex"]
        named = dict(zip(("agent_id", "client_address", "feedback_index"), key, strict=True))
        if name == "NewFeedback" and agent and key not in self.feedback:
            self.feedback[key] = named | mined | {
                "value": amount(f["value"]), "value_double": float(f["value"]), "value_decimals": f["valueDecimals"],
                "tag1": f["tag1"], "tag2": f["tag2"], "endpoint": f["endpoint"], "feedback_uri": f["feedbackURI"],
                "feedback_hash": f["feedbackHash"], "is_revoked": False}
            self.feeds["feedback_feed"].append((*key, f["value"] / 10 ** f["valueDecimals"], f["tag1"], f["tag2"],
                                                log["block_number"], log["log_index"], log["block_timestamp"]))
        elif name == "FeedbackRevoked" and key in self.feedback:
            self.feedback[key]["is_revoked"] = True
        elif name == "ResponseAppended" and key in self.feedback:
            self.histories["feedback_responses"].append(named | {
                "responder": f["responder"], "response_uri": f["responseURI"], "response_hash": f["responseHash"],
                "created_at": log["block_timestamp"]})

    def _job(self, name: str, f: dict, job: dict, place: tuple, mined: dict) -> None:
        job_id, at = f["jobId"], mined["created_at"]
        if name in PAID:
            kind, who = PAID[name]
            self.histories["job_payments"].append(
                {"job_id": job_id, "kind": kind, "recipient": f[who], "amount": amount(f["amount"])} | mined)
            return
        if name == "ProviderSet":
            job["provider"] = f["provider"]
        if name in ("BudgetSet", "JobFunded"):
            job["budget"] = amount(f["amount"])
        if name in STATUS:
            if job["status"] != STATUS[name]:
                self.feeds["job_status_feed"].append((job_id, *place, job["status"], STATUS[name], job["budget"], at))
            job["status"] = STATUS[name]
        job["updated_at"] = at
        if name == "JobSubmitted":
            self.histories["job_submissions"].append(
                {"job_id": job_id, "deliverable": f["deliverable"], "submitted_at": at})
        if name in SETTLED:
            kind, who = SETTLED[name]
            row = {"job_id": job_id, "kind": kind, "actor": f.get(who), "reason": f.get("reason")}
            self.histories["job_settlements"].append(row | mined)
            self.feeds["settlement_feed"].append((*row.values(), *place, at))

    def reputation(self) -> dict[int, tuple[int, float | None]]:
        """Non-revoked feedback and its mean score for every agent with feedback."""
        scores: dict[int, list[float]] = defaultdict(list)
        for row in self.feedback.values():
            scores[row["agent_id"]] += [] if row["is_revoked"] else [row["value_double"] / 10.0 ** row["value_decimals"]]
        return {agent: (len(found), sum(found) / len(found) if found else None) for agent, found in scores.items()}

    def trending(self) -> Counter:
        """(window start, agent): new feedback in the 24 hours from each full hour on."""
        counts: Counter = Counter()
        for agent, *_, at in self.feeds["feedback_feed"]:
            hour = at.replace(minute=0, second=0, microsecond=0)
            counts.update((hour - dt.timedelta(hours=back), agent) for back in range(24))
        return counts
