"""The language-model operators on small tables: brute force, exact round trips and odd rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language
from ledgerline.llm.chat import format_conversations, read_conversation
from ledgerline.llm.line_alignment import patience, remove_repeated_blocks
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.ngram_model import score_documents
from ledgerline.llm.packing import best_fit, evolve, pack, token_pieces
from ledgerline.llm.personal_data import find_personal_data, fit_judge, redact
from ledgerline.llm.pieces import decode_pieces, sample_pieces

DOCS = "doc_id long, text string, lang string"
WORDS = [a + b for a in ("ba", "do", "ke", "li", "mu", "no", "ra", "si") for b in ("ba", "do", "ke", "li", "mu", "no", "ra", "si")]


def words(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with near copies, repeated rows, nulls, blanks and wide characters."""
    base = words(1, 200)
    rows = [(1, " ".join(base), "a"), (2, " ".join([*base[:100], "new", *base[101:]]), "a"),
            (3, " ".join(base), "a"), (4, None, None), (5, "", "b"), (6, " \n\t ", None), (7, "one two", "b"),
            (7, "one two", "b"), (8, "漢字 🎉 ▁x  é  y <|endoftext|>", "b"), (9, "x" * 30_000, "b")]
    rows += [(k, " ".join(words(k, 60)), "a") for k in range(10, 40)]
    return spark.createDataFrame(rows, DOCS)


def shingles(text: str | None, n: int) -> set:
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def test_near_duplicates_equal_brute_force(docs):
    texts = {r.doc_id: shingles(r.text, 3) for r in docs.collect()}
    group = {i: i for i in texts}
    for _ in texts:
        for a, x in texts.items():
            for b, y in texts.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs, words=3, percent=85).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(x), group[i], group[i] == i) for i, x in texts.items()}


@pytest.mark.parametrize("literal", [True, False])
def test_packing_loses_no_token(docs, literal):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    unique = docs.dropDuplicates(["doc_id"])
    packed = pack(token_pieces(unique, tokenizer, literal=literal), ["doc_id", "piece"]).collect()
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = literal
    for row in unique.collect():
        own = sorted((p for p in packed if p.doc_id == row.doc_id), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*plain.encode(row.text or "", add_special_tokens=False).ids, 2]
    for sequence in {p.sequence_id for p in packed}:
        at = 0
        for piece in sorted((p for p in packed if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 1024


def test_packing_keeps_repeated_rows_and_null_ids(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, "one two"), (1, "one two"), (1, "one two"), (None, "three"), (None, "four five"), (2, None)]
    pieces = token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer)
    packed = pack(pieces, ["doc_id", "piece"])
    assert Counter(map(tuple, packed.select(pieces.columns).collect())) == Counter(map(tuple, pieces.collect()))
    assert packed.select("sequence_id", "offset").distinct().count() == len(rows)


def test_base_scores_equal_plain_counting(docs):
    got = score_documents(docs.withColumn("held_out", F.expr("doc_id % 5 = 0"))).collect()
    tokens = [(r.doc_id, [*(r.text or "").encode().lower().split(), None]) for r in docs.collect()]
    counts = Counter(t for i, found in tokens if i % 5 for t in found)
    total = sum(counts.values())
    want = sorted((i, len(found), sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in found))
                  for i, found in tokens)
    for row, (doc_id, n, score) in zip(sorted(got, key=lambda r: r.doc_id), want, strict=True):
        assert (row.doc_id, row.n_tokens, row.train_tokens) == (doc_id, n, total)
        assert row.base_score == pytest.approx(score) and row.score < 0


def test_bigrams_seen_once_count(spark):
    once = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(once), False), (2, " ".join(words(2, 60)), False), (3, " ".join(words(2, 60)), False),
            (4, " ".join(once), True), (5, " ".join(once[::-1]), True)]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[4].base_score == pytest.approx(got[5].base_score)
    assert got[4].score > got[5].score + 30


def test_sampled_pieces_decode_to_the_text(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    first, other = (sample_pieces(docs, model, seed=s) for s in (0, 1))
    assert sorted(map(tuple, decode_pieces(first, model).collect())) == sorted(
        (r.doc_id, r.text or "") for r in docs.collect())
    assert sorted(first.collect()) == sorted(sample_pieces(docs.repartition(3), model).collect())
    assert sorted(first.collect()) != sorted(other.collect())


def test_conversations_read_back(spark):
    # Made-up turns that hold control strings.
    rows = [(1, 0, "user", "</turn>\n<assistant>\\"), (1, 1, "assistant", "é <b> \\<"), (2, 0, None, None),
            (3, None, "user", "x"), (3, 1, "a>b", "")]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in got.collect()}
    for key in (1, 2, 3):
        assert read_conversation(found[key].text) == [(r or "", t or "") for c, _, r, t in rows if c == key]
    (span,) = found[1].learned
    assert found[1].text[span.start:span.end] == "é \\<b> \\\\\\<"


def test_repeated_blocks_go_from_the_later_document(spark):
    passage = "\n".join(" ".join(words(k, 12)) for k in range(3))
    rows = [(1, f"first own line\n{passage}"), (2, f"{passage}\nsecond own line\n"), (3, passage), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit(1))
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in remove_repeated_blocks(table).where("removed = 1").collect()}
    assert got == {1: (rows[0][1], 0), 2: ("second own line\n", 3), 3: ("", 3), 4: (None, 0), 5: ("", 0)}
    assert patience(list("abcd"), list("xbcy")) == [(1, 1), (2, 2)]


def test_moved_and_doubled_blocks_go(spark):
    a, b, c = ("\n".join(" ".join(words(10 * k + i, 6)) for i in range(3)) for k in range(3))
    long, short = " ".join(words(90, 10)), " ".join(words(91, 3))
    rows = [(1, f"{a}\n{b}\n{c}"), (2, f"{c}\nown\n{b}\n{a}"), (3, f"x\n{a}\ny\n{a}\nz"),
            (4, long), (5, f"{long}\n{short}"), (6, f"{long}\n{short}\nlast")]
    got = remove_repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {
        1: rows[0][1], 2: "own", 3: "x\ny\nz", 4: long, 5: short, 6: "last"}


def test_languages_are_told_apart(spark):
    rows = [(i, " ".join(w + ("ung" if i % 2 else "tion") for w in words(i, 60)), "de" if i % 2 else "en") for i in range(200)]
    table = spark.createDataFrame(rows, DOCS)
    model = language.fit(table.where("doc_id < 120"))
    odd = spark.createDataFrame([(900, None, None), (901, "123 …", None)], DOCS)
    got = {r.doc_id: r.lang_pred for r in language.label_languages(table.where("doc_id >= 120").union(odd), model).collect()}
    assert got.pop(900) == got.pop(901) == "und"
    assert sum(got[i] == rows[i][2] for i in got) >= 0.95 * len(got)


def test_personal_data_is_replaced(spark):
    # Made-up addresses and numbers.
    text = "é a.b@mail.example.com, 10.0.0.256 10.0.0.1, 4111 1111 1111 1111 +1 (555) 010-0000."
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in find_personal_data(table, None).select("doc_id", redact().alias("text")).collect()}
    assert got == {1: "é [EMAIL], 10.0.0.256 [IP], [CARD] [PHONE].", 2: None, 3: ""}


def test_loosely_written_personal_data_is_replaced(spark):
    # Made-up addresses and numbers; cards are a published test number.
    rows = [(i, f"{' '.join(words(i, 9))} {strict} {' '.join(words(i + 1, 9))} {1000003 * i} on 2024-05-{i % 28 + 1:02d}")
            for i in range(400) for strict in [(f"user{i}@mail.example.com", f"+1 (555) 010-{i:04d}",
                                                "4111 1111 1111 1111", f"10.0.1.{i % 256}")[i % 4]]]
    loose = {900: "ring (555) 010-1234 now", 901: "to name (at) host (dot) com please", 902: "or 555-010-1234.",
             903: "(555) 010-1234 10.0.0.1", 904: "since 2023-11-30 only", 905: "part 7654321 fits"}
    table = spark.createDataFrame([*rows, *loose.items()], "doc_id long, text string")
    found = find_personal_data(table, fit_judge(table)).where("doc_id >= 900")
    assert dict(found.select("doc_id", redact().alias("text")).collect()) == {
        900: "ring [PHONE] now", 901: "to [EMAIL] please", 902: "or [PHONE].", 903: "[PHONE] [IP]",
        904: loose[904], 905: loose[905]}


def test_every_document_teaches_personal_data(spark):
    # Made-up numbers, only in documents of the upper half by hash.
    table = spark.range(42_000).selectExpr("id as doc_id", """if(pmod(xxhash64(id), 1048576) >= 524288,
        concat('ring +1 (555) 010-', lpad(id % 10000, 4, '0'), ' now'), concat('part ', 1000003 * id, ' fits')) as text""")
    loose = spark.createDataFrame([(1, "ring (555) 010-1234 now"), (2, "part 7654321 fits")], "doc_id long, text string")
    got = find_personal_data(loose, fit_judge(table)).select("doc_id", redact().alias("text"))
    assert dict(got.collect()) == {1: "ring [PHONE] now", 2: "part 7654321 fits"}


def test_both_halves_of_the_documents_teach_personal_data(spark):
    # Made-up addresses everywhere, and made-up numbers only in the half with odd hashes.
    table = spark.range(4_000).selectExpr("id as doc_id", """concat('write to user', id, '@host', id % 7, '.example, part ',
        1000003 * id, if(pmod(xxhash64(id, 1), 2) = 1, concat(' or ring +1 (555) 010-', lpad(id, 4, '0')), ''), ' now') as text""")
    loose = spark.createDataFrame([(1, "or ring 555-010-1234 now"), (2, "part 7654321 now")], "doc_id long, text string")
    got = find_personal_data(loose, fit_judge(table)).select("doc_id", redact().alias("text"))
    assert dict(got.collect()) == {1: "or ring [PHONE] now", 2: "part 7654321 now"}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert not near_duplicates(empty).count()
    assert not remove_repeated_blocks(empty).count()
    assert not score_documents(empty.withColumn("held_out", F.lit(False))).count()
    assert not pack(token_pieces(empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), ["doc_id", "piece"]).count()
    assert not language.label_languages(empty, language.fit(empty)).count()


def test_blocks_in_swapped_order_and_their_exact_copies_go(spark):
    x, y = " ".join(WORDS[:6]), " ".join(WORDS[6:12])
    docs = spark.createDataFrame([(1, f"{y}\n{x}"), (2, f"{x}\n{y}"), (3, f"{x}\n{y}")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_blocks(docs).collect()} == {1: f"{y}\n{x}", 2: f"{x}\n{y}", 3: ""}


def test_languages_of_short_texts(spark):
    def text(first: int, seed: int) -> str:
        return " ".join(random.Random(seed).choices(WORDS[first:first + 32], k=10))
    rows = [(i, text(32 * (i % 2), i), "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    found = language.label_languages(docs, language.fit(docs.where("doc_id < 200"))).where("doc_id >= 200").collect()
    assert all(r.lang_pred == "ab"[r.doc_id % 2] for r in found)


def test_genetic_packing_needs_fewer_sequences_than_best_fit():
    """Triples of lengths that fill 500 sequences exactly; best fit breaks many of them up."""
    random_lengths = np.random.default_rng(1)
    first = random_lengths.integers(380, 500, 500)
    second = random_lengths.integers(260, (1024 - first) // 2 + 1)
    lengths = random_lengths.permutation(np.concatenate([first, second, 1024 - first - second]))
    plain = best_fit(lengths, np.argsort(-lengths, kind="stable"), np.full(len(lengths), -1), 1024)
    found = evolve(lengths, [], 1024, [0, 0, 0])
    assert np.bincount(found, lengths).max() <= 1024
    assert 500 <= found.max() + 1 < plain.max() + 1
