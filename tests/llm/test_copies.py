"""Near copies of documents, lines and vectors, URL rules and archives on small made-up rows."""

import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from cohortkit.llm import archives, line_copies, near_copies, storage, url_filters, vectors
from cohortkit.llm.components import connected_components


def _components(ids, links):
    """Smallest id that each id reaches, by brute force."""
    lowest = {i: i for i in ids}
    while True:
        new = dict(lowest)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == lowest:
            return lowest
        lowest = new


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(20, 40)] + [(5, k) for k in range(50, 80)] + [(90, 90), (91, 92), (92, 91), (39, 7)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _components({x for p in links for x in p}, links)
    assert got == {k: v for k, v in want.items() if k != 90}


def test_near_copies_equal_brute_force(spark):
    source = random.Random(8)
    base = [f"w{source.randint(0, 500)}" for _ in range(90)]
    rows = [(i, " ".join(w if source.random() > 0.02 else f"x{source.randint(0, 999)}" for w in base)) for i in range(60)]
    rows += [(i, " ".join(f"w{source.randint(0, 60)}" for _ in range(source.randint(1, 9)))) for i in range(100, 160)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "One two"), (204, "one  TWO"), (205, rows[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in near_copies.near_copies(docs, width=4).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    want = _components(sets, links)
    assert len(links) > 100
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_links_that_stars_miss_are_found(spark):
    """0 is like neither 1 nor 2, which are alike; all pairs met at the hub 0 only."""
    sets = {0: range(0, 50), 1: range(25, 75), 2: range(26, 76)}
    pairs = spark.createDataFrame([(0, 1), (0, 2)], "hub long, id long")
    table = spark.createDataFrame([(i, len(s), list(s)) for i, s in sets.items()], "id long, n long, shingles array<long>")
    none = spark.createDataFrame([], "id long, component_id long")
    found = near_copies._links_between_components(pairs, none, table, 80).collect()
    assert {tuple(sorted(r)) for r in found} == {(1, 2)}


def test_repeated_lines_go(spark):
    line = "this is a line of ten words that many pages hold"
    rows = [(1, f"Unique start of one.\n{line}\nok"), (2, line.upper() + "\nsecond text has its own line here"), (3, line.replace("ten", "11") + "\nok"),
            (4, "new " + line), (5, line.removesuffix(" hold")), (6, "this is no line of ten words that few pages hold"), (7, None), (8, ""),
            (9, "short one here\nshort two here\nshort one here"), (None, line)]
    got = line_copies.drop_repeated_lines(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string"))
    texts = {r.doc_id: (r.text, r.removed_lines) for r in got.collect()}
    assert texts == {1: (rows[0][1], 0), 2: ("second text has its own line here", 1), 3: ("ok", 1), 4: ("", 1), 5: ("", 1), 6: (rows[5][1], 0),
                     7: (None, 0), 8: ("", 0), 9: ("short one here\nshort two here", 1), None: ("", 1)}
    assert line_copies.drop_repeated_lines(got.limit(0)).count() == 0


def test_rows_with_equal_or_missing_ids_are_told_apart(spark):
    line = "this line stands in two of the rows"
    rows = [(None, f"a first line alone\n{line}"), (None, f"one more line alone\n{line}"), (None, "the third row begins\nand ends with its own words"),
            (5, "five has this start\nand then this end"), (5, f"five again but otherwise\n{line}")]
    got = line_copies.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted(r.text for r in got) == sorted([rows[0][1].split("\n")[0], rows[1][1].split("\n")[0], *(r[1] for r in rows[2:])])
    assert sum(r.removed_lines for r in got) == 2


def test_texts_in_files_are_not_stored_again(spark, monkeypatch, tmp_path):
    line = "this line stands in two of the rows"
    rows = [(None, f"a first line alone\n{line}"), (None, f"one more line alone\n{line}"), (5, "five has this start"), (5, f"five again but otherwise\n{line}")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    names, folder = [], storage.run_folder
    monkeypatch.setattr(storage, "run_folder", lambda session, name: names.append(name) or folder(session, name))
    got = line_copies.drop_repeated_lines(spark.read.parquet(f"{tmp_path}/docs").select("doc_id", "text")).collect()
    assert names and "numbered_rows" not in names
    assert sorted(r.text for r in got) == sorted(["a first line alone", "one more line alone", "five has this start", rows[3][1]])


def test_lines_without_spaces_are_compared(spark):
    line = "今天天气很好我们一起去公园散步吧"
    rows = [(1, line), (2, f"{line}\n好的"), (3, line.replace("公", "花") + "\n好的"), (4, "ภาษาไทยไม่มีช่องว่าง"), (5, "ภาษาไทยไม่มีช่องว่าง\nok"),
            (6, "Read more\nhttps://example.org/a"), (7, "Read more\nhttps://example.org/a"), (8, "https://example.org/b")]
    got = line_copies.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    left = {1: line, 2: "好的", 3: "好的", 4: rows[3][1], 5: "ok", 6: rows[5][1], 7: "Read more", 8: rows[7][1]}
    assert {r.doc_id: r.text for r in got.collect()} == left
    assert {r.doc_id for r in got.where(F.col("text").rlike(line_copies.LONG_LINE)).collect()} == {1, 4, 6, 8}


def test_longer_lines_may_differ_by_more_words(spark):
    source = random.Random(6)
    lines = []
    for n in (8, 9, 10, 15, 16, 17, 24, 40, 64, 123, 200):
        base = [f"w{source.randint(0, 9999)}" for _ in range(n)]
        lines.append(base)
        for edits in (1, 2, n // 8, n // 8 + 1, n // 6 + 1):
            line = list(base)
            for _ in range(edits):
                at, new = source.randrange(len(line)), [f"x{source.randint(0, 9999)}"]
                line[at:at + source.randint(0, 1)] = source.choice([new, new, []])
            lines.append(line)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]
    near = lambda a, b: a == b or abs(len(a) - len(b)) <= min(len(a), len(b)) // 8 and distance(a, b) <= min(len(a), len(b)) // 8
    want = [int(any(near(line, x) for x in lines[:i])) for i, line in enumerate(lines)]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.removed_lines for r in line_copies.drop_repeated_lines(docs).collect()}
    assert 20 < sum(want) < len(want) - 20 and [got[i] for i in range(len(lines))] == want


def test_unlike_long_lines_are_told_apart_without_an_edit_table(monkeypatch):
    source = np.random.default_rng(3)
    words = [source.integers(0, 2**62, n) for n in (20_000, 20_000, 9, 9, 9, 20_000)]
    others = [source.permuted(words[0]), source.integers(0, 2**62, 20_000), words[2], np.append(words[3][:7], [1, 2]), np.append(words[4][:8], 1), words[5][1:]]
    compared = []
    few_edits = line_copies.few_edits
    monkeypatch.setattr(line_copies, "few_edits", lambda a, b: compared.append([len(x) for x in a]) or few_edits(a, b))
    monkeypatch.setattr(line_copies, "MOST_WORDS", 50_000)
    batch = pa.RecordBatch.from_pydict({"line": list(range(1, 6)), "words": words[1:], "others": others[1:]})
    assert [x for part in line_copies._near_rows([batch]) for x in part.column("line").to_pylist()] == [2, 4, 5]
    assert sorted(n for part in compared for n in part) == [9, 9, 20_000]
    assert max(map(sum, compared)) <= 50_000
    assert line_copies._few_other_words([words[0].view(np.uint64)], [others[0].view(np.uint64)]).tolist() == [True]


def test_packed_marks_keep_those_of_two_lines(monkeypatch):
    """Equal lines count as one, however the marks are cut into rows and batches."""
    monkeypatch.setattr(line_copies, "MOST_MARKS", 5)
    source = random.Random(4)
    lines = [(source.getrandbits(63), [source.randint(0, 30) << 31 for _ in range(source.randint(0, 7))]) for _ in range(30)]
    lines += lines[:10]
    column = pa.array([b"".join(m.to_bytes(line_copies.MARK_BYTES, "little") for m in marks) for _, marks in lines], pa.binary())
    batch = pa.RecordBatch.from_arrays([pa.array([h for h, _ in lines]), column], ["first_hash", "marks"])
    packed = pa.Table.from_batches(line_copies._packed_marks([batch.slice(0, 17), batch.slice(17)])).sort_by("bucket").combine_chunks()
    got = [tuple(r.values()) for part in line_copies._shared_marks(packed.to_batches(max_chunksize=3)) for r in part.to_pylist()]
    holders = {m: {h >> line_copies.REST_BITS for h, marks in lines if m in marks} for _, marks in lines for m in marks}
    assert sorted(got) == sorted((m, h) for m, hashes in holders.items() if len(hashes) > 1 for h in hashes)
    assert len(got) > 50


@pytest.mark.parametrize("block", [4_096, 40])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(vectors, "PART_ROWS", 16)
    noise = np.random.default_rng(4)
    centres = noise.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + noise.normal(size=8) * 0.35).tolist()) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(5)] + [(300, None), (301, []), (302, [0.0] * 8), (303, [float("nan")] * 8), (304, [1.0, None])]
    got = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, n int")).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 300}
    links = [(a, b) for a in usable for b in usable if a < b and usable[a] @ usable[b] >= 0.9]
    want = _components([i for i, _ in rows], links)
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: (sum(i in p for p in links), want[i]) for i, _ in rows}


def test_longest_url_rule_decides(spark):
    rules = [("org/", "block"), ("a.org/x", "allow"), ("b.org", "allow"), ("b.org", "block"), ("a.org/x/secret", "block")]
    urls = {"http://A.org/x/1?q": "allow", "https://w.a.org/x/secret.html": "block", "http://a.org/y#x": "block", "http://a.org": "allow",
            "http://c.b.org": "block", "http://xorg/": "allow", "a.org/x": "allow", None: "allow", "": "allow", "x://a.org/x/s\n": "allow"}
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, rule string")
    rows = url_filters.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert len(rows) == 2 * len(urls) and all(r.verdict == urls[r.url] for r in rows)
    nothing = spark.createDataFrame([], "rule string, verdict string")
    assert url_filters.judge_urls(pages, nothing).where("rule is not null or verdict <> 'allow'").count() == 0


def test_long_hosts_and_full_filters_lose_no_rule(spark, monkeypatch):
    long_host = "http://" + "a." * 60_000 + "b.org/x"
    pages = spark.createDataFrame([(long_host,), ("http://s7.org/p",), ("http://t7.org/p",)], "url string")
    rules = spark.createDataFrame([(f"s{i}.org/", "block") for i in range(500)] + [("b.org/", "block")], "rule string, verdict string")
    for blocks in (url_filters.MOST_BLOCKS, 1):  # with one block, all keys pass the filter
        monkeypatch.setattr(url_filters, "MOST_BLOCKS", blocks)
        found = {r.url: r.rule for r in url_filters.judge_urls(pages, rules).collect()}
        assert found == {long_host: "b.org/", "http://s7.org/p": "s7.org/", "http://t7.org/p": None}


def test_archives_give_back_every_record(spark):
    rows = [("urn:x:1", "http://a.org/ü b\r\nX: y", "<p>é</p>" * 300, None), ("urn:x:2", None, "", None), ("urn:x:3", "http://b", "<p>é</p>" * 300, "urn:x:1"),
            ("urn:x:4", "http://c", None, None), (None, "http://d", "a\r\n\r\nb", None)]
    records = spark.createDataFrame(rows, "record_id string, url string, payload string, refers_to string")
    got = {r.record_id if r.url != "http://d" else None: r for r in archives.read_archives(archives.write_archives(records)).collect()}
    assert len(got) == 5
    for name, _, payload, refers_to in rows:
        data = (payload or "").encode()
        assert (got[name].payload_bytes, got[name].refers_to) == (len(data), refers_to)
        assert got[name].payload == (None if refers_to else data)
    assert got["urn:x:3"].payload_digest == got["urn:x:1"].payload_digest
    written = archives.write_archives(records).first().path.removeprefix("file:")
    with open(written, "rb") as file:
        assert struct.unpack("<I", file.read(4)) == (archives.DICTIONARY_FRAME,)
    assert archives.read_archives(archives.write_archives(records.limit(0))).count() == 0


@pytest.mark.parametrize("dictionary", ["compressed", "missing"])
def test_archives_written_elsewhere(spark, tmp_path, dictionary):
    """An archive as crawlers write it, made up for the test: it begins with a warcinfo record, and digests vary."""
    def record(kind, block, version="1.0", **headers):
        lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{kind}>", "WARC-Date": "2020-01-01T00:00:00Z", "Content-Length": len(block)}
        lines |= {k.replace("_", "-"): v for k, v in headers.items()}
        return f"WARC/{version}\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode() + b"\r\n" + block + b"\r\n\r\n"
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>text</p>"
    http = {"Content_Type": "application/http; msgtype=response"}
    records = [record("warcinfo", b"software: x\r\n", Content_Type="application/warc-fields"), record("response", page, "1.1", **http),
               record("revisit", page[:30], WARC_Payload_Digest="sha1:" + hashlib.sha1(b"<p>text</p>").hexdigest(), **http),
               record("resource", b"", WARC_Payload_Digest="md5:0")]
    shared = zstandard.ZstdCompressionDict(b"WARC/1.0 text" * 9, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    start, packer = b"", zstandard.ZstdCompressor()
    if dictionary == "compressed":
        data, packer = packer.compress(shared.as_bytes()), zstandard.ZstdCompressor(dict_data=shared)
        start = struct.pack("<II", archives.DICTIONARY_FRAME, len(data)) + data
    (tmp_path / "a.warc.zst").write_bytes(start + b"".join(map(packer.compress, records)))
    found = {r.record_type: r for r in archives.read_archives(spark.createDataFrame([(f"file:{tmp_path}/a.warc.zst",)], "path string")).collect()}
    assert {k: r.payload for k, r in found.items()} == {"warcinfo": b"software: x\r\n", "response": b"<p>text</p>", "revisit": None, "resource": b""}
    assert found["revisit"].payload_digest == found["response"].payload_digest and found["revisit"].refers_to is None


def test_damaged_records_are_refused():
    record = archives._record({"payload": b"text", "refers_to": None, "record_id": "urn:x", "url": None}, "2024-01-01T00:00:00Z")
    assert archives.parse_record(record)["payload"] == b"text"
    # deliberately corrupted for the test
    for bad in (record[:-1], record.replace(b"text\r\n\r\n", b"tent\r\n\r\n"), record.replace(b"WARC-Date", b"X-Date"), record.replace(b"WARC/1.1", b"HTTP/1.1")):
        with pytest.raises(ValueError):
            archives.parse_record(bad)
