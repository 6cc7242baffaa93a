"""Operators on single documents against plain Python versions of what they compute."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopledger.llm import byte_bpe, license_scan, quality_rules, queries, token_files
from shopledger.llm.decontamination import add_contamination
from shopledger.llm.texts import free_name

from .conftest import TEXTS


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measurements_match_plain_counts(spark, odd_texts, small_dir, texts_of):
    ledger = quality_rules.add_ledger(odd_texts, "ledger_")
    assert ledger.columns == [*odd_texts.columns, "ledger_"]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r.doc_id: tuple(r[n] for n in names) for r in ledger.select("doc_id", "ledger_.measures.*").collect()}
    assert found == {i: measured(t) for i, t in enumerate(TEXTS)}
    table = {r.doc_id: tuple(r[n] for n in names) for r in queries.rule_ledger(spark, small_dir).collect()}
    assert table == {i: measured(t) for i, t in texts_of(spark, small_dir).items()}


def judged(text):
    """(base_failed, kept) by all rules, each counted plainly."""
    n, chars, symbols, dup_lines, repeated = measured(text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x.strip(" \t\n\x0b\x0c\r") for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    base = n < 50 or 100 * repeated > 50 * n
    bad = (10 * symbols > 3 * n or 2 * dup_lines > len(lines) or 2 * sum(c in quality_rules.UPPER for c in text or "") > chars or not 3 * n <= chars <= 12 * n
           or 10 * sum(any(c.isalpha() for c in w) for w in words) < 8 * n or sum(w in quality_rules.COMMON for w in words) < 2
           or 10 * sum(x[0] in "-*\u2022" for x in lines) > 9 * len(lines) or 10 * sum(x.endswith(("...", "\u2026")) for x in lines) > 3 * len(lines))
    return base, not (base or bad)


PROSE = "It is said that the people of the town have to be up with the sun and that they go to the market on foot each day of the week"


def test_verdicts_match_plain_rules(spark, small_dir, texts_of):
    """Made-up documents that each break one rule, and those of the table."""
    long = [f"{PROSE} {i} {PROSE[::-1]} {i * 7}" for i in range(3)]
    odd = ["\n".join(long), "\n".join(f"- {x}" for x in long), "\n".join(f"{x}..." for x in long), "\n".join(long).upper(), " ".join(map(str, range(60))),
           "\n".join(long[:1] * 5), " ".join(f"wort{i}" for i in range(70)), " ".join("abcdefghijklmnopq"[i % 9 :] + str(i) for i in range(70)), None, ""]
    ledger = quality_rules.add_ledger(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"))
    passed = {r.doc_id: r.kept for r in ledger.select("doc_id", quality_rules.passes(F.col("ledger.failed"), quality_rules.TRAINING).alias("kept")).collect()}
    assert passed == {i: judged(t)[1] for i, t in enumerate(odd)}
    found = {r.doc_id: (r.base_failed, r.kept) for r in queries.rule_ledger(spark, small_dir).collect()}
    assert found == {i: judged(t) for i, t in texts_of(spark, small_dir).items()}


def test_policies_and_ablation_read_only_the_bits(spark):
    short, symbols = (quality_rules.Policy("", 1, (r,)).mask for r in ("too_short", "symbols"))
    ledger = spark.createDataFrame([(0,), (short,), (short | symbols,), (symbols,), (symbols,)], "failed long")
    assert ledger.where(quality_rules.passes(F.col("failed"), quality_rules.BASE)).count() == 3
    policy = quality_rules.Policy("both", 1, ("too_short", "symbols"))
    assert {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablation(ledger, policy).collect()} == {
        "too_short": (2, 1), "symbols": (3, 2)}
    assert quality_rules.ablation(ledger.limit(0), policy).count() == 0


def letter_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits(text, items, window=13):
    words, hit, found = letter_words(text), set(), set()
    for item, item_text in items:
        w = letter_words(item_text)
        size = min(window, len(w))
        wanted = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


ITEMS = [
    (1, " ".join(f"w{i}" for i in range(40))), (2, "Just five words, not more!"), (3, None), (4, ""),
    (5, " ".join(f"w{i}" for i in range(40))), (6, " ".join(f"w{i}" for i in range(20, 60))), (7, "again and again and again " * 5), (8, "solo"),
]
TRAINING = [
    None, "", "x " * 60, " ".join(f"W{i}," for i in range(60)), "before " + " ".join(f"w{i}" for i in range(5, 17)) + " after",
    "b " + " ".join(f"w{i}" for i in range(5, 18)) + " a", "some just five words not more here", "again and " * 40, "solo", "w0 " * 30,
    "just five words not just five words not more " * 20, " ".join(f"w{i}" for i in [*range(30), *range(10, 40)]),
]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_contamination_matches_brute_force(spark, block_bytes):
    docs = spark.createDataFrame(list(enumerate(TRAINING)), "doc_id long, text string").coalesce(2)
    for items in (ITEMS, [i for i in ITEMS if i[0] not in (2, 8)], []):
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        found = {r.doc_id: r.found for r in add_contamination(docs, benchmark, "found", block_bytes=block_bytes).collect()}
        assert {i: (f.n_words, f.n_hit, f["items"]) for i, f in found.items()} == {i: hits(t, items) for i, t in enumerate(TRAINING)}
    assert all(f.contaminated is False for f in found.values())


def test_longest_match_is_reported_with_its_place(spark):
    docs = spark.createDataFrame([(0, TRAINING[11])], "doc_id long, text string")
    found = add_contamination(docs, spark.createDataFrame(ITEMS[:1], "item_id long, text string"), "found").first().found
    assert [(m.word, m.words) for m in found.matches] == [(0, 30), (30, 30)] and found.longest == 30


def test_repetitive_texts_are_searched_whole(spark):
    text, items = "again " * 40_000 + "end", spark.createDataFrame([(1, "again " * 200), (2, "again end")], "item_id long, text string")
    found = add_contamination(spark.createDataFrame([(0, text)], "doc_id long, text string"), items).first().contamination
    assert (found.n_words, found.n_hit, found["items"], found.longest) == (40_001, 40_001, ["1", "2"], 200)


def test_contamination_of_the_tables(spark, small_dir, texts_of):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    for r in queries.contaminated_documents(spark, small_dir).collect():
        n_words, n_hit, found = hits(texts_of(spark, small_dir)[r.doc_id], items) if r.doc_id % 3 == 0 or r.n_hit else (r.n_words, 0, [])
        assert (r.n_words, r.n_hit, r.n_items) == (n_words, n_hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)


def test_licence_phrases_and_templates(spark, odd_texts):
    found = {r.doc_id: r.found for r in license_scan.add_licences(odd_texts, "found").collect()}
    assert found[0].n_words == 0 and found[0].places == []
    mit = found[18]
    assert mit.places == [3, 5, 7, 9] and mit.labels == ["apache", "mit"] and mit.templates == ["mit-notice"]
    assert mit.covered == 1.0


def test_base_phrases_match_a_plain_search(spark, small_dir, texts_of):
    phrases = [(tuple(p.split()), label) for p, label in license_scan.PHRASES.items()]
    texts = texts_of(spark, small_dir)
    for r in queries.licence_wording(spark, small_dir).collect():
        words = letter_words(texts[r.doc_id])
        places = [(i, label) for i in range(len(words)) for p, label in phrases if tuple(words[i : i + len(p)]) == p]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}


def test_whole_licences_need_their_mandatory_words(spark):
    """Licence texts filled in for made-up authors, then with a changed condition."""
    filled = {label: re.sub(r"<<var;words=\d+>>", "Ann", re.sub(r"<<(begin|end)Optional>>", "", text)) for label, text in license_scan.LICENCES.items()}
    short = {label: re.sub(r"<<var;words=\d+>>", "Ann and Bob", re.sub(r"(?s)<<beginOptional>>.*?<<endOptional>>", " ", text))
             for label, text in license_scan.LICENCES.items() if "words=1>>" not in text}
    rows = [(k, f"v1 {t} end") for texts in (filled, short) for k, t in texts.items()]
    changed = filled["mit-text"].replace("without restriction", "without restriction, except for commercial use")
    found = license_scan.add_licences(spark.createDataFrame([*rows, ("", changed)], "label string, text string")).collect()
    for r in found:
        whole = {t for t in r.licences.templates if t in license_scan.LICENCES}
        assert whole == ({r.label} if r.label else set()), r.label
    assert "mit-grant" in found[-1].licences.templates


def test_template_regions():
    words = lambda text: text.encode().split()
    a = license_scan.Automaton("granted by <<var;words=2>> to all <<beginOptional>>of <<beginOptional>>the <<endOptional>>world<<endOptional>>")
    assert a.match(words("x granted by some body to all of world y"), 1) == 8
    assert a.match(words("granted by to all of the world"), 0) == 7
    assert a.match(words("granted by one two three to all"), 0) == 0
    assert a.match(words("granted to all"), 0) == 0
    assert a.match(words("granted by me to all of them"), 0) == 5


def test_free_template_start_is_refused(odd_texts):
    with pytest.raises(ValueError):
        license_scan.add_licences(odd_texts, "found", templates={"any": "<<var;words=3>> license"})


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, queries.byte_vocabulary())


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_byte_tokens_equal_plain_merging_and_come_back(spark, odd_texts, ranks, reference, small_dir, texts_of):
    encoded = byte_bpe.add_tokens(odd_texts, ranks, "e").select("doc_id", "e.ids")
    for r in byte_bpe.add_bytes(encoded, ranks).collect():
        ids = reference.encode_ordinary(TEXTS[r.doc_id] or "")
        assert r.ids == struct.pack(f"<{len(ids)}I", *ids), repr(TEXTS[r.doc_id])
        assert r.decoded.bytes == (TEXTS[r.doc_id] or "").encode()
    texts = texts_of(spark, small_dir)
    for r in queries.byte_tokens(spark, small_dir).collect():
        ids = reference.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_prefix_table_follows_appends_and_edits(ranks):
    pairs = byte_bpe.BytePairs(ranks)
    piece = b"internationalisierungsmassnahmen" * 40
    table = byte_bpe.PrefixTable(pairs, piece[:500])
    table.append(piece[500:])
    assert table.last == byte_bpe.PrefixTable(pairs, piece).last
    for end in (1, 7, 100):
        assert table.tokens(end) == byte_bpe.PrefixTable(pairs, piece[:end]).tokens()
    for start, end, new in ((3, 9, b"xyz"), (200, 200, b"inserted"), (50, 90, b""), (0, 1, b"I"), (1000, 1100, b"q" * 30)):
        computed = table.replace(start, end, new)
        assert table.last == byte_bpe.PrefixTable(pairs, table.piece).last
        assert computed < len(table.piece) - start or start > 900


def test_stored_tokens_are_in_order_and_whole(spark, odd_texts, small_dir, texts_of, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    token_files.write_tokens(odd_texts, token_files.read_definition(spark, path), str(tmp_path / "odd"))
    rows = sorted(token_files.read_tokens(spark, str(tmp_path / "odd")).collect(), key=lambda r: r.doc_id)
    start = 0
    for r, text in zip(rows, TEXTS, strict=True):
        assert r.token_ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], repr(text)
        assert (r.start, r.n_tokens) == (start, len(r.token_ids))
        start += r.n_tokens
    texts, start = texts_of(spark, small_dir), 0
    for r in sorted(queries.stored_tokens(spark, small_dir).collect()):
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_lengths_are_read_without_the_ids(spark, odd_texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(odd_texts, token_files.read_definition(spark, path), str(tmp_path / "t"))
    plan = token_files.read_tokens(spark, str(tmp_path / "t")).select("doc_id", "start")._jdf.queryExecution().executedPlan().toString()
    assert "token_ids" not in plan


def test_free_name(odd_texts):
    assert free_name(odd_texts, "Ledger") == "Ledger_" and free_name(odd_texts, "new") == "new"


def test_empty_tables(spark, odd_texts, ranks):
    none = odd_texts.limit(0)
    for df in (quality_rules.add_ledger(none, "l"), license_scan.add_licences(none, "l"), byte_bpe.add_tokens(none, ranks),
               add_contamination(none, spark.createDataFrame(ITEMS, "item_id long, text string"))):
        assert df.count() == 0
