"""Dataset proofs against a hash tree built in plain Python."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lapsewise.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str], proofs: list[list[tuple[str, str]]]) -> str:
    """The root over ``nodes``; ``proofs[i]`` collects what stands before and after leaf ``i``'s branch."""
    own = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(own):
            low = at - at % 16
            proofs[leaf].append(("".join(nodes[low:at]), "".join(nodes[at + 1 : low + 16])))
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        own = [at // 16 for at in own]
    return nodes[0]


def expected(rows: list[tuple]) -> dict:
    """``id: (leaf, subroot, root, proof)`` for ``(id, group, text)`` rows with unique ids."""
    spell = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0]))
    groups = [list(g) for _, g in groupby(order, key=lambda r: r[1])]
    leaves = [[digest("".join(map(spell, r))) for r in g] for g in groups]
    proofs = [[[] for _ in g] for g in groups]
    subroots = [climb(list(hashes), way) for hashes, way in zip(leaves, proofs)]
    crowns = [[] for _ in groups]
    root = climb(list(subroots), crowns)
    return {
        r[0]: (leaf, subroot, root, digest("".join(b + a for b, a in way + crown)))
        for g, hashes, ways, subroot, crown in zip(groups, leaves, proofs, subroots, crowns)
        for r, leaf, way in zip(g, hashes, ways)
    }


def proven(spark, rows, changed=None):
    table = spark.createDataFrame(rows, "id bigint, group string, text string")
    leaf = manifest.row_hash(*(F.col(c) for c in table.columns))
    claimed = F.when(F.col("id") == changed, manifest.row_hash(F.col("id"), F.col("group"), F.lit("changed")))
    return manifest.prove_rows(table, F.col("group"), F.col("id"), leaf, claimed, F.col("id")).collect()


# Sizes around full runs, full blocks, and a last subtree with fewer blocks than its neighbours.
@pytest.mark.parametrize("sizes", [[1], [16, 17], [256, 1, 257], [16 * 256 + 300, 2], [33 * 256 + 5], [1] * 40])
def test_proofs_equal_a_plain_tree(spark, sizes):
    names = [None, "", "é", *(f"g{i}" for i in range(40))]
    rows, start = [], 0
    for name, size in zip(names, sizes):
        rows += [(start + i, name, None if i % 7 == 0 else "x" * (i % 5)) for i in range(size)]
        start += size
    want = expected(rows)
    got = proven(spark, rows, changed=3)
    assert {r.kept: (r.leaf, r.subroot, r.root, r.proof) for r in got} == want and len(got) == len(rows)
    assert all((r.folded == r.root) == (r.kept != 3) for r in got)


def test_odd_tables(spark):
    assert proven(spark, []) == []
    repeated = proven(spark, [(1, "a", "t"), (1, "a", "t"), (None, None, None)])
    assert len(repeated) == 3 and all(r.folded == r.root for r in repeated)
