"""The tracked on-chain events and contracts.

Event definitions are those of the ERC-8004 identity, reputation and
validation registries, the ERC-721 transfer event and the ERC-8183 job
escrow.  Each entry is (event name, topic0, parameters in signature order as
(name, ABI type, indexed)).  topic0 is the Keccak-256 hash of the event
signature, e.g. ``Transfer(address,address,uint256)``.
"""

from __future__ import annotations

# Event name, topic0 (Keccak-256 of the signature), parameters (name, type, indexed).
EVENTS = (
    ("Registered", "0xca52e62c367d81bb2e328eb795f7c7ba24afb478408a26c0e201d155c449bc4a",
     (("agentId", "uint256", True), ("agentURI", "string", False), ("owner", "address", True))),
    ("MetadataSet", "0x2c149ed548c6d2993cd73efe187df6eccabe4538091b33adbd25fafdb8a1468b",
     (("agentId", "uint256", True), ("indexedMetadataKey", "string", True),
      ("metadataKey", "string", False), ("metadataValue", "bytes", False))),
    ("URIUpdated", "0x3a2c7fffc2cba7582c690e3b82c453ea02a308326a98a3ad7576c606336409fb",
     (("agentId", "uint256", True), ("newURI", "string", False), ("updatedBy", "address", True))),
    ("NewFeedback", "0x6a4a61743519c9d648a14e6493f47dbe3ff1aa29e7785c96c8326a205e58febc",
     (("agentId", "uint256", True), ("clientAddress", "address", True),
      ("feedbackIndex", "uint64", False), ("value", "int128", False),
      ("valueDecimals", "uint8", False), ("indexedTag1", "string", True),
      ("tag1", "string", False), ("tag2", "string", False), ("endpoint", "string", False),
      ("feedbackURI", "string", False), ("feedbackHash", "bytes32", False))),
    ("FeedbackRevoked", "0x25156fd3288212246d8b008d5921fde376c71ed14ac2e072a506eb06fde6d09d",
     (("agentId", "uint256", True), ("clientAddress", "address", True),
      ("feedbackIndex", "uint64", True))),
    ("ResponseAppended", "0xb1c6be0b5b8aef6539e2fac0fd131a2faa7b49edf8e505b5eb0ad487d56051d4",
     (("agentId", "uint256", True), ("clientAddress", "address", True),
      ("feedbackIndex", "uint64", False), ("responder", "address", True),
      ("responseURI", "string", False), ("responseHash", "bytes32", False))),
    ("ValidationRequest", "0x530436c3634a98e1e626b0898be2f1e9980cc1bd2a78c07a0aba52d0a48a5059",
     (("validatorAddress", "address", True), ("agentId", "uint256", True),
      ("requestURI", "string", False), ("requestHash", "bytes32", True))),
    ("ValidationResponse", "0xafddf629e874ccc3963b6a888c477bd464a6c8525024fc88759ea3b2326349ae",
     (("validatorAddress", "address", True), ("agentId", "uint256", True),
      ("requestHash", "bytes32", True), ("response", "uint8", False),
      ("responseURI", "string", False), ("responseHash", "bytes32", False),
      ("tag", "string", False))),
    ("Transfer", "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
     (("from", "address", True), ("to", "address", True), ("tokenId", "uint256", True))),
    ("JobCreated", "0xb0f0239bfdd96453e24733e18bfc24b70d8fadf123dd977473518dd577ee79b9",
     (("jobId", "uint256", True), ("client", "address", True), ("provider", "address", True),
      ("evaluator", "address", False), ("expiredAt", "uint256", False),
      ("hook", "address", False))),
    ("ProviderSet", "0x9a87df076ea1725aba8ba29d32517ce37c9597d88cbf16ec6707892cc330ab69",
     (("jobId", "uint256", True), ("provider", "address", True))),
    ("BudgetSet", "0x869e2577b006bf47ee981cf6fec2e25583548081c14b98deab587f77b5068038",
     (("jobId", "uint256", True), ("amount", "uint256", False))),
    ("JobFunded", "0xe3fbcc1ea1bdc559ec7f0347efde7655e58b5f45a30b0e4470a583c3ef5496b3",
     (("jobId", "uint256", True), ("client", "address", True), ("amount", "uint256", False))),
    ("JobSubmitted", "0x80c17db79857f338a6a6df68a6883ecc0ce78e2202fe61ed979733573f40538e",
     (("jobId", "uint256", True), ("provider", "address", True),
      ("deliverable", "bytes32", False))),
    ("JobCompleted", "0x0fd54bd364fa9e67f17b091aefe930932c09fe7651cf5ad02c71a418f3341444",
     (("jobId", "uint256", True), ("evaluator", "address", True), ("reason", "bytes32", False))),
    ("JobRejected", "0xae7362b1af91f4492868987b9c73990d780060811551b58728fbe96fd1bab275",
     (("jobId", "uint256", True), ("rejector", "address", True), ("reason", "bytes32", False))),
    ("JobExpired", "0x97237956f8810192811e2c3f273fd02c5d6295206fdd9c62e6fe2bfc19ba9232",
     (("jobId", "uint256", True),)),
    ("PaymentReleased", "0x21d71db5be59bb9fa133895586b7404307dd33fb93b16db09dc6f1d9d7d231b0",
     (("jobId", "uint256", True), ("provider", "address", True), ("amount", "uint256", False))),
    ("EvaluatorFeePaid", "0x253dd534010ac976fa263caa123bae79b9c50292adf7ce67bdc5ec309f784e61",
     (("jobId", "uint256", True), ("evaluator", "address", True), ("amount", "uint256", False))),
    ("Refunded", "0x7ca5472b7ea78c2c0141c5a12ee6d170cf4ce8ed06be3d22c8252ddfc7a6a2c4",
     (("jobId", "uint256", True), ("client", "address", True), ("amount", "uint256", False))),
)

# The watched deployments: identity, reputation, validation registries and the job escrow.
WATCHED_CONTRACTS = (
    "0x8004a169fb4a3325136eb29fa0ceb6d2e539a432",
    "0x8004b6c3e0d1a3d7f95b0e4c29a1ea8c7d2f6b11",
    "0x8004cb39f29c09145b1d3d3e5f4cf7f1ba0e7e22",
    "0x8183e5d0c9f7b2a64e1d0a55c3b7f8e2d4a91c33",
)

EVENT_NAMES = tuple(e[0] for e in EVENTS)
TOPIC0 = {name: topic for name, topic, _ in EVENTS}
PARAMS = {name: params for name, _, params in EVENTS}
ID_PARAMS = ("agentId", "tokenId", "jobId")
DYNAMIC_TYPES = ("string", "bytes")

AGENT_EVENTS = ("Registered", "URIUpdated", "Transfer")
FEEDBACK_EVENTS = ("NewFeedback", "FeedbackRevoked", "ResponseAppended")
VALIDATION_EVENTS = ("ValidationRequest", "ValidationResponse")
JOB_STATUS = {"JobCreated": "Open", "JobFunded": "Funded", "JobSubmitted": "Submitted",
              "JobCompleted": "Completed", "JobRejected": "Rejected", "JobExpired": "Expired"}
SETTLEMENT_KIND = {"JobCompleted": "completed", "JobRejected": "rejected", "JobExpired": "expired"}
PAYMENT_KIND = {"PaymentReleased": ("payment_released", "provider"),
                "EvaluatorFeePaid": ("evaluator_fee", "evaluator"),
                "Refunded": ("refund", "client")}
ESCROW_EVENTS = ("JobCreated", "ProviderSet", "BudgetSet", "JobFunded", "JobSubmitted",
                 "JobCompleted", "JobRejected", "JobExpired", "PaymentReleased",
                 "EvaluatorFeePaid", "Refunded")


def indexed_count(name: str) -> int:
    return sum(1 for _, _, idx in PARAMS[name] if idx)


def head_words(name: str) -> int:
    """Number of 32-byte words in the event's static data head."""
    return sum(1 for _, _, idx in PARAMS[name] if not idx)
