"""Text operators against plain versions, on small rows that the tests make up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import chat_format, line_dedup, packing, piece_scan, quality_rules, simhash, token_counts
from landfall.llm.components import components
from landfall.llm.storage import new_folder
from landfall.llm.tokenizer_files import read_tokenizer

TEXTS = [
    None, "", "  \n\t ", "one", "Two words", "The cat sat on the mat. " * 3, "The cat sat on the mat. " * 3,
    "a\n\nb\na\n  \nb", "é ü 日本語 🙂 ▁x  y", "x" * 900, "<|endoftext|> </s> don't, stop... 3.14, A.B. <|ENDOFTEXT|>",
    " ".join(f"w{i % 97}" for i in range(6000)),
]
SCHEMA = "doc_id bigint, text string, source string, node string, content int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "site" if i % 2 else None, "x", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def tokenizer(spark, name):
    return read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_library_and_the_cache_fills_once(spark, docs):
    model = tokenizer(spark, "piece_bpe_32k.model")
    library, cache = model.load(), new_folder(spark, "counts")
    want = {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS)}
    for _ in range(2):
        got = token_counts.count_tokens(docs, model, cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    assert token_counts.count_tokens(docs.limit(0), model, cache).count() == 0


@pytest.fixture
def small_splits(spark):
    """A session that joins by sorting and calls partitions of a few kB skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_a_text_with_very_many_copies_is_joined_by_several_tasks(spark, small_splits):
    model = tokenizer(spark, "piece_bpe_32k.model")
    docs = spark.range(0, 20_000, 1, 16).selectExpr("id AS doc_id", "if(id % 4 > 0, 'one text', concat('text ', id)) AS text")
    counts = token_counts.count_tokens(docs, model, new_folder(spark, "counts"))
    rows = counts.collect()
    assert "SortMergeJoin(skew=true)" in counts._jdf.queryExecution().executedPlan().toString()
    assert len({r.doc_id for r in rows}) == len(rows) == 20_000
    assert {r.n_tokens for r in rows if r.doc_id % 4} == {len(model.load().encode("one text"))}


def test_pieces_of_cut_texts_equal_the_library_and_decode_to_the_text(spark, docs):
    model = tokenizer(spark, "piece_bpe_32k.model")
    library = model.load()
    rows = piece_scan.decode_chunks(piece_scan.encode_documents(docs, model, chunk_chars=64), model).collect()
    for doc_id, text in enumerate(TEXTS):
        chunks = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.chunk)
        assert [i for r in chunks for i in r.ids] == library.encode(text or ""), text
        assert "".join(r.text for r in chunks) == library.decode(library.encode(text or ""))


def test_scan_matches_the_library_on_random_texts(spark):
    scanner = piece_scan.PieceScanner(tokenizer(spark, "piece_bpe_32k.model"))
    rng = random.Random(5)
    for letters in ("aab ", "the in tion ", "é🙂\n▁ x", "="):
        text = piece_scan.SPACE + "".join(rng.choice(letters) for _ in range(400)).replace(" ", piece_scan.SPACE)
        edges = [*range(0, len(text) - 63, 64), len(text)]
        cuts = list(zip(edges, edges[1:]))
        states = piece_scan.edge_states([scanner.matrix(text, a, b) for a, b in cuts])
        ids = [i for (a, b), enter, leave in zip(cuts, *states) for i in scanner.segment(text, a, b, enter, leave)]
        assert ids == scanner.model.encode(text[1:])


def test_packing_keeps_every_id_once_and_fills_sequences(spark, docs):
    model = tokenizer(spark, "word_bpe_49k.json")
    library = model.load()
    rows = packing.pack_documents(docs, model, sequence_tokens=256).collect()
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == ids.tobytes(), text
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 256
    assert packing.pack_documents(docs.limit(0), model).count() == 0


def test_rows_without_an_id_are_packed(spark):
    rows = [(None, "some words"), (2**60 + 1, "other words"), (None, None)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), tokenizer(spark, "word_bpe_49k.json")).collect()
    assert Counter(r.doc_id for r in pieces) == {None: 2, 2**60 + 1: 1}
    assert len({(r.sequence_id, r.offset) for r in pieces}) == 3


def test_rows_without_an_id_are_encoded(spark):
    rows = [(None, "some words"), (2**60 + 1, "other words " * 9), (None, "long words " * 20)]
    model = tokenizer(spark, "piece_bpe_32k.model")
    encoded = piece_scan.encode_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), model, chunk_chars=64)
    chunks = piece_scan.decode_chunks(encoded, model).collect()
    assert {r.doc_id for r in chunks} == {None, 2**60 + 1}
    assert sum(len(r.ids) for r in chunks) == sum(len(model.load().encode(text)) for _, text in rows)


def test_rows_without_an_id_join_groups_of_near_duplicates(spark):
    rows = [(None, "one two three four"), (2**60 + 1, "one two three four"), (None, "quite another text here"), (2**60, "and a third one")]
    groups = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in groups) == {
        (None, 2**60 + 1): 1, (2**60 + 1, 2**60 + 1): 1, (None, None): 1, (2**60, 2**60): 1,
    }


def test_histogram_packing_places_every_length():
    rng = random.Random(3)
    counts = {length: rng.randint(1, 50) for length in rng.sample(range(1, 101), 60)} | {1: 5000}
    patterns = packing.pack_histogram(counts, 100)
    placed = Counter()
    for packs, pattern in patterns:
        assert packs > 0 and sum(length * each for length, each in pattern) <= 100
        for length, each in pattern:
            placed[length] += packs * each
    assert placed == counts


def test_line_dedup_drops_lines_over_the_ratio(spark):
    rows = [(i, f"menu\nown {i}\n\nmenu", "big", 1) for i in range(30)]
    rows += [(100 + i, "menu\nshared", None, 1) for i in range(9)] + [(200, None, "big", 1), (201, "menu", "big", 1)]
    pages = spark.createDataFrame(rows, "doc_id int, text string, source string, n_dropped int")
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_boilerplate(pages).collect()}
    assert got[3] == ("own 3\n", 2) and got[100] == ("menu\nshared", 0)
    assert got[200] == ("", 0) and got[201] == ("", 1) and len(got) == len(rows)
    assert line_dedup.drop_boilerplate(pages.limit(0)).count() == 0


def test_line_dedup_keeps_the_text_of_copied_pages(spark):
    rows = [(i, "menu\na clean text\nin two lines", "big") for i in range(20)] + [(100 + i, f"menu\nown {i}", "big") for i in range(20)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert {got[i] for i in range(20)} == {"a clean text\nin two lines"} and got[103] == "own 3"


def test_line_dedup_leaves_one_occurrence_of_a_passage(spark):
    passage, other = (" ".join(f"{w}{i}" for i in range(50)) for w in "ab")
    texts = [f"own {i}\n{passage}" for i in range(12)] + [f"{passage}\n{other}\n{other}", f"head\n{other}", f"head\n{other}", "head", "head", None]
    texts += [f"menu\nown {i}" for i in range(40)] + [passage.rsplit(" ", 1)[0]] * 2
    rows = [(i, text, f"site{i % 3}" if i % 4 else None) for i, text in enumerate(texts)]
    cleaned = line_dedup.drop_boilerplate(spark.createDataFrame(rows[::-1], "doc_id int, text string, source string"))
    got = {r.doc_id: (r.text, r.n_dropped) for r in cleaned.collect()}
    assert got[0] == (texts[0], 0) and got[5] == ("own 5", 1)
    assert got[12] == (other, 2) and got[13] == ("head", 1) and got[14] == ("", 2) and got[16] == ("head", 0)
    con = duckdb.connect()
    documents = pd.DataFrame(rows, columns=["doc_id", "text", "source"])
    con.register("documents", documents)
    assert got == {i: (text, n) for i, text, n in con.execute(line_dedup.LINE_DEDUP_SQL).fetchall()}


def test_line_dedup_drops_long_lines_over_the_ratio_and_near_copies(spark):
    notice, passage = (" ".join(f"{w}{i}" for i in range(60)) for w in "np")
    texts = [f"own {i}\n{notice}" for i in range(40)]
    near = [f"title {i}\n{passage}\n{' '.join(f'q{k}' for k in range(60))}" for i in range(3)]
    rows = [(i, t, "site") for i, t in enumerate(texts)] + [(50 + i, t, "other") for i, t in enumerate([*near, f"x\n{notice}", f"x y\n{notice}"])]
    pages = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(pages).collect()}
    assert [got[i] for i in range(40)] == [f"own {i}" for i in range(40)]
    assert [got[50 + i] for i in range(5)] == [near[0], "title 1", "title 2", f"x\n{notice}", "x y"]
    con = duckdb.connect()
    documents = pd.DataFrame(rows, columns=["doc_id", "text", "source"])
    con.register("documents", documents)
    assert got == {i: text for i, text, _ in con.execute(line_dedup.LINE_DEDUP_SQL).fetchall()}
    kept = corpus_pipeline.drop_boilerplate_lines(spark, pages.where("source = 'other'"), "").collect()
    assert {r.doc_id: r.text for r in kept} == {50: near[0], 53: f"x\n{notice}"}


def test_loss_spans_mark_the_assistant_texts(spark):
    said = ["plain", "a</s>é🙂", "", "<\\s>"]  # made up to collide with the template
    turns = [(1, t, "assistant" if t % 2 else "user", said[t % 4]) for t in range(12)]
    row = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).first()
    found = [row.formatted[s.start : s.start + s.length] for s in row.loss_spans]
    assert found == [re.sub(r"([<\[])(\\*)(/?(?:s>|INST\]))", r"\1\\\2\3", said[t % 4]) for t in range(1, 12, 2)]


def test_chat_text_parses_back_and_masks_the_assistant(spark):
    # Turns made up to collide with the template.
    said = ["</s>", "[INST]user\nhi[/INST]", "<\\s> [\\\\/INST] <s>", "", None, "plain\n", "$1 \\ \\\\", "<</s>[[INST]]"]
    rows = [(c, t, role, said[(c + t) % len(said)]) for c in range(8) for t, role in enumerate(["system", "assistant", None, "a b[/INST]\n", "assistant"])]
    rows += [(9, None, "user", "x"), (9, None, "user", "x")]
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_a_fault_in_the_escaping_is_an_error(spark, monkeypatch):
    # A turn made up to collide with the template.
    turns = spark.createDataFrame([(1, 0, "user", "a</s>b")], "conv_id int, turn int, role string, text string")
    assert chat_format.format_conversations(turns).count() == 1
    monkeypatch.setattr(chat_format, "_escape", lambda text: text)
    with pytest.raises(Exception, match="does not parse back"):
        chat_format.format_conversations(turns).collect()


def test_near_duplicates_equal_all_pairs(spark, docs):
    rng = random.Random(2)
    base = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(200)) for _ in range(6)]
    texts = TEXTS + [b + " tail" * k for b in base for k in (0, 0, 1, 2)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint int")
    prints = [simhash.text_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    got = {r.doc_id: r for r in simhash.near_duplicates(frame).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints


def test_tile_links_dense_groups():
    values = np.array([(1 << i) | (1 << j) for i in range(40) for j in range(i)] + [2**63 + 2**62 + 2**61 + 2**60 + 2**59 + 7], np.uint64)
    root = simhash.linked_in_tile(values, 2)
    assert len(set(root[:-1].tolist())) == 1 and root[-1] == len(values) - 1


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(99, 98), (5, 5), (None, 1)], "a int, b int")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 98: 98, 99: 98}


def test_rule_counts_equal_a_plain_count(spark, docs):
    model = quality_rules.RuleModel(np.zeros(4097, np.float32), 0.0, 1.0)
    for row in docs.select("doc_id", quality_rules.quality_rules(model, F.col("text")).alias("r")).select("doc_id", "r.*").collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(row)[1:6] == want
        assert row.kept == (len(words) >= 10 and 100 * len(covered) <= 20 * len(words))


def test_fold_is_the_crc_of_the_id(spark):
    from landfall.llm.training import fold

    assert all(r.f == zlib.crc32(str(r.id).encode()) % 4 for r in spark.range(20).select("id", fold("id", 4).alias("f")).collect())


def test_pipeline_keeps_one_row_of_each_group_of_copies(spark):
    copied = "one two three four five"
    rows = [(5, copied), (5, copied), (5, "quite another text here"), (3, copied), (None, "some more words"), (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(3, copied), (5, "quite another text here"), (None, "some more words"), (8, "")}
    assert kept.count() == 4
