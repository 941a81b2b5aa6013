"""Log decoding: exact integer text, a round trip through a test encoder, and quarantine reasons."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from hirelens.functions import abi
from hirelens.functions.events import EVENTS, PARAMS, TOPIC0, WATCHED_CONTRACTS
from hirelens.operators import decode
from hirelens.sources.schemas import CHAIN_LOGS

ESCROW = WATCHED_CONTRACTS[3]


def _word(v: int) -> str:
    return "%064x" % (v % (1 << 256))


def _addr_word(a: str) -> str:
    return "0" * 24 + a[2:].lower()


def encode(name: str, values: dict) -> tuple[str, str]:
    """ABI-encode an event's parameters into (topics, data) as the exporter writes them."""
    topics = [TOPIC0[name]]
    head, tail = [], []
    dynamic_at = []
    for pname, ptype, indexed in PARAMS[name]:
        v = values[pname]
        if indexed:
            if ptype == "address":
                topics.append("0x" + _addr_word(v))
            elif ptype.startswith("uint"):
                topics.append("0x" + _word(v))
            else:  # bytes32 or hash of an indexed string
                topics.append(v)
            continue
        if ptype in ("string", "bytes"):
            raw = v.encode("utf-8") if ptype == "string" else bytes.fromhex(v[2:])
            dynamic_at.append((len(head), raw))
            head.append(None)
        elif ptype == "address":
            head.append(_addr_word(v))
        elif ptype == "int128":
            head.append(_word(v))
        elif ptype.startswith("uint"):
            head.append(_word(v))
        else:
            head.append(v[2:])
    offset = 32 * len(head)
    for pos, raw in dynamic_at:
        head[pos] = _word(offset)
        padded = raw.hex() + "0" * ((-len(raw.hex())) % 64)
        tail.append(_word(len(raw)) + padded)
        offset += 32 + len(padded) // 2
    return ",".join(topics), "0x" + "".join(head) + "".join(tail)


def test_number_text_matches_python_ints(spark):
    random.seed(7)
    values = [0, 1, 2 ** 64 - 1, 2 ** 64, 10 ** 38 - 1, 10 ** 38, 2 ** 127 - 1, 2 ** 128,
              2 ** 255, 2 ** 256 - 1, 2 ** 256 - 2 ** 64, 2 ** 256 - 2 ** 128, 10 ** 52, 10 ** 78 // 9,
              2 ** 256 - 2 ** 127, 2 ** 256 - 10 ** 38 - 1]
    values += [random.getrandbits(random.choice([8, 64, 65, 127, 128, 129, 256])) for _ in range(200)]
    df = spark.createDataFrame([(_word(v),) for v in values], "w string")
    text_u, text_s = abi.number_text(F.col("w"), F.lit(False)), abi.number_text(F.col("w"), F.lit(True))
    for row in df.select("w", text_u.alias("u"), text_s.alias("s")).collect():
        u = int(row.w, 16)
        s = u - (1 << 256) if u >= 1 << 255 else u
        assert row.u == str(u)
        assert row.s == str(s)


def _log(topics, data, block, index=0, address=ESCROW, removed=False):
    ts = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=2 * (block - 37819200))
    return (address, topics, data, "0x" + "ab" * 32, block, "0x%064x" % block, index, removed, ts)


def sample_values():
    # Addresses, hashes and texts are made up for the test.
    a = "0x" + "11" * 20
    b = "0x" + "22" * 20
    h = "0x" + "33" * 32
    return {
        "Registered": {"agentId": 7, "agentURI": "ipfs://x/é", "owner": a},
        "MetadataSet": {"agentId": 7, "indexedMetadataKey": h, "metadataKey": "Key ",
                        "metadataValue": "0x00ff10"},
        "URIUpdated": {"agentId": 7, "newURI": "", "updatedBy": b},
        "NewFeedback": {"agentId": 7, "clientAddress": b, "feedbackIndex": 1, "value": -(10 ** 39),
                        "valueDecimals": 2, "indexedTag1": h, "tag1": "Speed", "tag2": "",
                        "endpoint": "https://e", "feedbackURI": "", "feedbackHash": h},
        "FeedbackRevoked": {"agentId": 7, "clientAddress": b, "feedbackIndex": 1},
        "ResponseAppended": {"agentId": 7, "clientAddress": b, "feedbackIndex": 1, "responder": a,
                             "responseURI": "r", "responseHash": h},
        "ValidationRequest": {"validatorAddress": a, "agentId": 7, "requestURI": "q", "requestHash": h},
        "ValidationResponse": {"validatorAddress": a, "agentId": 7, "requestHash": h, "response": 250,
                               "responseURI": "", "responseHash": h, "tag": "t"},
        "Transfer": {"from": a, "to": b, "tokenId": 7},
        "JobCreated": {"jobId": 9, "client": a, "provider": b, "evaluator": a,
                       "expiredAt": 2 ** 70, "hook": "0x" + "00" * 20},
        "ProviderSet": {"jobId": 9, "provider": b},
        "BudgetSet": {"jobId": 9, "amount": 2 ** 256 - 1},
        "JobFunded": {"jobId": 9, "client": a, "amount": 10 ** 20},
        "JobSubmitted": {"jobId": 9, "provider": b, "deliverable": h},
        "JobCompleted": {"jobId": 9, "evaluator": a, "reason": h},
        "JobRejected": {"jobId": 9, "rejector": a, "reason": h},
        "JobExpired": {"jobId": 9},
        "PaymentReleased": {"jobId": 9, "provider": b, "amount": 5},
        "EvaluatorFeePaid": {"jobId": 9, "evaluator": a, "amount": 1},
        "Refunded": {"jobId": 9, "client": a, "amount": 0},
    }


def _expected_text(ptype: str, v) -> str:
    if ptype == "address":
        return v.lower()
    if ptype.startswith("uint") or ptype == "int128":
        return str(v)
    return v


def test_every_event_round_trips(spark):
    values = sample_values()
    rows = []
    for i, (name, _, _) in enumerate(EVENTS):
        topics, data = encode(name, values[name])
        rows.append(_log(topics, data, 37819300 + i))
    logs = spark.createDataFrame(rows, CHAIN_LOGS)
    out = {r.event_name: r.fields for r in decode.decode_chain_logs(logs).collect()}
    assert set(out) == {e[0] for e in EVENTS}
    for name, params in PARAMS.items():
        for pname, ptype, _ in params:
            assert out[name][pname] == _expected_text(ptype, values[name][pname]), (name, pname)


def test_quarantine_reasons_and_reorgs(spark):
    # The broken logs below are made up for the test: truncated, malformed and reorged on purpose.
    values = sample_values()
    topics, data = encode("JobFunded", values["JobFunded"])
    reg_topics, reg_data = encode("Registered", values["Registered"])
    bad_addr = topics.split(",")
    bad_addr[2] = "0x" + "ff" * 12 + "11" * 20
    big_id = topics.split(",")
    big_id[1] = "0x" + _word(2 ** 63)
    rows = [
        _log("", "0x", 37819300, 0),                                   # no topics
        _log(",".join(topics.split(",")[:2]), data, 37819301, 0),       # too few topics
        _log(topics, data[:-2], 37819302, 0),                           # truncated data
        _log(reg_topics, reg_data[:2 + 64] + _word(10 ** 6) + reg_data[2 + 128:], 37819303, 0),  # offset past end
        _log(",".join(bad_addr), data, 37819304, 0),                    # malformed address
        _log(",".join(big_id), data, 37819305, 0),                      # id beyond int64
        _log(topics, data, 37819306, 0),                                # good, then reorged away
        _log(topics, data, 37819306, 0, removed=True),
        _log(topics, data, 37819307, 0), _log(topics, data, 37819307, 0),  # replayed copy
        _log("0x" + "99" * 32, "0x", 37819308, 0),                     # untracked event: ignored
        _log(topics, data, 37819309, 0, address="0x" + "77" * 20),      # other contract: ignored
    ]
    logs = spark.createDataFrame(rows, CHAIN_LOGS)
    reasons = {r.block_number: r.reason for r in decode.rejected_logs(logs).collect()}
    assert reasons == {37819300: "no_topics", 37819301: "too_few_topics", 37819302: "bad_data",
                       37819303: "bad_data", 37819304: "bad_address", 37819305: "id_out_of_range"}
    decoded = decode.decode_chain_logs(logs).collect()
    assert [r.block_number for r in decoded] == [37819307]
