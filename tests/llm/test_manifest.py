from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from hirelens.llm.manifest import OpenTree, manifest, siblings, verified_copies

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, received string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values: object) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def proofs(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some nodes and each one's siblings, level by level, the plain way."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[at:at + 16] for at in range(0, len(nodes), 16)]
    root, above = proofs([digest(*run) for run in runs])
    return root, [run[:i] + run[i + 1:] + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def rows(spark):
    plain = [(i, f"src{i % 3}" if i > 700 else "big", "en", i % 7, f"Text {i} É", "t", f"Text {i} É")
             for i in range(1, 1100)]
    odd = [(-5, None, None, None, None, None, None), (2000, "", None, 0, "", "t", None), (2001, "é", "x", 1, "A", "t", "a"),
           (2002, None, "de", 3, "12:é", "t", "12:é"), (7, "big", "en", 0, "same id", "t", "other")]
    return spark.createDataFrame(plain + odd, SCHEMA).repartition(5)


def test_witnesses_complete_as_siblings_arrive():
    for count in (1, 2, 16, 17, 32, 255, 256):
        nodes = [digest(str(i)) for i in range(count)]
        height = 0 if count == 1 else 1 if count <= 16 else 2
        tree = OpenTree()
        witnesses = [tree.append(node) for node in nodes]
        root, expected = proofs(nodes)
        assert tree.finish(height) == root
        for witness, passed in zip(witnesses, expected, strict=True):
            assert "".join(a + b for a, b in siblings(witness, height, {})) == "".join(passed)


def test_every_copy_is_judged_by_the_plain_tree(spark):
    documents = rows(spark)
    sources: dict[str | None, list[tuple]] = {}
    for row in documents.collect():
        node = leaf(row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
        sources.setdefault(row["source"], []).append((row["doc_id"], node, row["text"] == row["received"]))
    order = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: proofs([node for _, node, _ in sorted(sources[name])]) for name in order}
    root, above = proofs([trees[name][0] for name in order])
    expected = {(doc_id, node, trees[name][0], root, digest(*passed, *higher), unchanged)
                for name, higher in zip(order, above, strict=True)
                for (doc_id, node, unchanged), passed in zip(sorted(sources[name]), trees[name][1], strict=True)}
    found = verified_copies(documents, "received").collect()
    assert len(found) == documents.count()
    assert {(*row[:5], row["verified"]) for row in found} == expected
    assert all((row["folded_root"] == root) == row["verified"] for row in found)


def test_one_row_and_none(spark):
    one = rows(spark).where("doc_id = 2001")
    row = manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf(2001, "é", "x", 1, "A") and row["witness"] == []
    assert manifest(one.where(F.lit(False))).count() == 0
