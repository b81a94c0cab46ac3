"""Web archives, conversation repair and the dataset manifest against plain brute force.

All pages, conversations and documents here are made up for the tests.
"""

import gzip
import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from sensorium.llm import conversation_repair, merkle_manifest, warc

PAGES = "page_id long, url string, html string, record_id string"


def test_archived_pages_come_back_with_their_payloads(spark, tmp_path):
    long, tricky = "ä" * 200_000, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 3
    pages = [(1, "http://a.example/ü x\r\n", tricky), (2, None, None), (3, "http://b.example/", ""), (4, "u", long), (5, "u", tricky),
             (9, "u", tricky), (7, "u", "short"), (8, "u", "short")]
    warc.write_archives(spark.createDataFrame([(*p, "clash") for p in pages], PAGES), str(tmp_path / "w"), archive_bytes=1000)
    rows = warc.captures(warc.read_records(spark, str(tmp_path / "w"))).collect()
    found = {int(r.metadata.fields["capture"]): r for r in rows}
    assert len(rows) == len(pages) and set(found) == {p[0] for p in pages}
    for page_id, url, html in pages:
        body, r = (html or "").encode(), found[page_id]
        assert r.response.payload_bytes == len(body) and r.response.payload_digest == hashlib.sha256(body).hexdigest()
        revisit = page_id in (5, 9)
        assert r.response.record_type == ("revisit" if revisit else "response")
        assert r.response.refers_to == ("urn:capture:1:response" if revisit else None)
        assert bytes(r.response.payload) == (b"" if revisit else body)
        assert r.request and r.response.status == 200 and (r.url is None) == (url is None)


def test_no_pages_make_an_empty_archive(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "w"))
    assert warc.captures(warc.read_records(spark, str(tmp_path / "w"))).count() == 0


def record(kind, name, block, *others, content="text/plain"):
    concurrent = "".join(f"WARC-Concurrent-To: <{o}>\r\n" for o in others)
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{concurrent}Content-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def test_foreign_archives_name_records_in_any_direction(spark, tmp_path):
    http = "application/http"
    first = [record("warcinfo", "i", "software: x\r\n"), record("request", "q1", "GET / HTTP/1.1\r\n\r\n", content=http),
             record("response", "r1", "HTTP/1.1 404 Gone\r\nServer: y\r\n\r\nbody", "q1", content=http)]
    second = [record("metadata", "m1", "via: z\r\n", "r1"), record("response", "r2", "HTTP/1.1 200 OK\r\n\r\n", content=http)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, first)))
    (tmp_path / "b.warc").write_bytes(b"".join(second))
    rows = {r.response.record_id: r for r in warc.captures(warc.read_records(spark, str(tmp_path))).collect()}
    assert set(rows) == {"r1", "r2"}
    assert rows["r1"].request.record_id == "q1" and rows["r1"].metadata.fields == {"via": "z"}
    assert rows["r1"].response.status == 404 and bytes(rows["r1"].response.payload) == b"body"
    assert rows["r2"].request is None and rows["r2"].metadata is None


def test_a_damaged_archive_is_an_error(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(record("resource", "r", "whole text")[:-8])
    with pytest.raises(Exception, match="ends inside a record"):
        warc.read_records(spark, str(tmp_path)).collect()


def plain_repair(rows):
    """The cheapest audit by trying all edits; rows are (role initial, fault)."""
    def legal(roles):
        roles = roles[1:] if roles[:1] == "s" and len(roles) > 1 else roles
        return all(r == "ua"[i % 2] for i, r in enumerate(roles)) and len(roles) % 2 == 0
    best = None
    for places in itertools.product(range(3), repeat=len(rows) + 1):  # insertions before each row and at the end
        for choice in itertools.product("KRD", repeat=len(rows)):
            if any(f in (1, 2) and c != "D" for (_, f), c in zip(rows, choice)):
                continue
            audit = "".join("I" * n + c for n, c in zip(places, [*choice, ""]))
            cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[c] for c in audit) + sum(f == 3 and c != "D" for (_, f), c in zip(rows, choice))
            if best and (cost, audit) >= best:
                continue
            options, at = [[]], iter(zip(rows, choice))
            for c in audit:
                if c == "I":
                    options = [o + [r] for o in options for r in "ua"]
                    continue
                (role, _), _ = next(at)
                if c != "D":
                    options = [o + [r] for o in options for r in ([role] if c == "K" else "ua")]
            if any(legal("".join(o)) and "x" not in o for o in options):
                best = cost, audit
    return best


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    cases = [[]] + [[(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(n)] for n in (1, 1, 2, 2, 3, 3, 3, 4, 4, 4, 4)]
    for case in cases:
        rows = bytes(4 * fault + conversation_repair.ROLES.index(role if role != "x" else "") for role, fault in case)
        for block in (1, 2, 100):
            assert conversation_repair.edits(rows, block) == plain_repair(case), case


def test_long_conversations_give_the_same_in_blocks():
    rows = bytes(random.Random(6).choices(range(16), k=3000))
    assert conversation_repair.edits(rows, 7) == conversation_repair.edits(rows, 10_000)


def test_repaired_conversations_report_faults_and_hash(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "assistant", "and so"), (1, 4, "assistant", "and so"),
            (2, None, "user", " \t"), (2, 3, None, None), (3, 0, "tool", "A?"), (3, 1, "assistant", "B! \n")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    named = spark.createDataFrame([(1,), (4,)], "conv_id long")
    found = {r.conv_id: r for r in conversation_repair.repaired_conversations(turns, named).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    values = lambda i: tuple(found[i])[1:]
    assert values(1) == (2, 0, 1, 1, 1, 4, "KKKD", sha("system:Be kind.\nuser:Hi.\nassistant:and so"))
    assert values(2) == (0, 2, 0, 0, 1, 6, "DD", sha(""))
    assert values(3) == (0, 0, 0, 0, 1, 2, "RK", sha("user:A?\nassistant:B! \n"))
    assert values(4) == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert set(found) == {1, 2, 3, 4}
    assert conversation_repair.repaired_conversations(turns.limit(0)).count() == 0


def plain_tree(nodes, target):
    """Root above `nodes` and the digests beside the path from node `target`."""
    beside = []
    while len(nodes) > 1:
        start = target - target % 16
        run = nodes[start : start + 16]
        beside.append((run[: target - start], run[target - start + 1 :]))
        nodes = [hashlib.sha256("".join(nodes[i : i + 16]).encode()).hexdigest() for i in range(0, len(nodes), 16)]
        target //= 16
    return nodes[0], beside


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_plain_trees(spark, levels):
    """With one level a superblock, small trees need several rounds up and down."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = [(i, None if i % 7 == 0 else f"Text Ü{i}", None if i % 50 == 3 else "en", "big" if i % 3 else None, i if i % 4 else None)
            for i in range(900)] + [(5000 + i, "x", "en", f"s{i:02d}", 1) for i in range(20)] + [(None, "", "", "", None)]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, lang string, source string, n_chars long, tree string")
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = {r.doc_id: r for r in merkle_manifest.manifest(table.withColumn("got", changed), "got", levels).collect()}
    assert len(found) == len(docs)
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d, text: sha("".join(map(written, (d[0], d[3], d[2], d[4], text))))
    sources = sorted({d[3] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((d for d in docs if d[3] == s), key=lambda d: (d[0] is not None, d[0] or 0)) for s in sources}
    subroots = [plain_tree([leaf(d, d[1]) for d in groups[s]], 0)[0] for s in sources]
    for s, group in groups.items():
        root, above = plain_tree(subroots, sources.index(s))
        leaves = [leaf(d, d[1]) for d in group]
        for at, d in list(enumerate(group))[:: 1 if len(group) < 30 else 37]:
            subroot, inside = plain_tree(leaves, at)
            text = d[1].lower() if d[1] and d[0] is not None and d[0] % 5 == 0 else d[1]
            node = leaf(d, text)
            for left, right in inside + above:
                node = sha("".join(left) + node + "".join(right))
            proof = sha("".join("".join(left + right) for left, right in inside + above))
            assert tuple(found[d[0]]) == (d[0], leaves[at], subroot, root, proof, node, text == d[1])


def test_manifest_of_no_documents_is_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    assert merkle_manifest.manifest(empty).count() == 0
