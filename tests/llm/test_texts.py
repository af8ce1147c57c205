"""Text operators against plain-Python versions on small made-up documents."""

import base64
import gzip
import hashlib
import math
import os
import random
import re
from fractions import Fraction
from urllib.parse import quote

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from fleetlens.llm import bpe, language, lines, mixing, passages, secrets, simhash
from fleetlens.llm.vocabulary import read_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n long, row string, mask string, fp string"


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences with copies, near copies, odd spacing, nulls, empty texts and repeated rows."""
    r = random.Random(5)
    pool = [" ".join(r.choices("alpha beta gamma delta eps zeta eta theta".split(), k=r.randint(1, 9))) for _ in range(40)]
    made = {i: "\n".join(r.choices(pool, k=r.randint(0, 8))) for i in range(70)}
    made |= {70: None, 71: "", 72: " \t\n\n ", 73: "alpha  beta\tgamma delta eps ", 74: "word " * 3000, 75: made[3], 76: "ÀÉ ß 漢字\x0b!"}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", 1, "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_keep_the_earliest(docs, texts):
    seen, expected = [], {}
    for i in sorted(texts):
        kept = []
        for line in (texts[i] or "").split("\n"):
            words = WORD.findall(line)
            if not words or not any(_near(words, other) for other in seen):
                kept.append(line)
            if words:
                seen.append(words)
        expected[i] = None if texts[i] is None else "\n".join(kept)
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got == expected


def test_long_lines_of_one_repeated_word(spark):
    texts = ["w " * 30000 + "x", "w " * 30000, "w " * 29999 + "y z", "w " * 30002]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.lines_dropped for r in got} == {0: 0, 1: 1, 2: 0, 3: 0}


def _near(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_mix_meets_targets(docs, texts):
    rows = [r for r in mixing.plan(docs).collect()]
    assert rows and all(r.taken <= 3 * r["size"] and r["size"] == len(WORD.findall(texts[r.doc_id] or "")) for r in rows)
    assert all(r.taken == len(r.positions) * r["size"] and r.positions == sorted(r.positions) for r in rows)
    targets = {r.source: (r.source_size, r.target) for r in rows}
    sizes, total = {k: v[0] for k, v in targets.items()}, sum(v[0] for v in targets.values())
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    expected, free = {}, set(sizes)
    while True:  # share, fix those above three times their size, share the rest again
        level = (total - sum(expected.values())) / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not above:
            break
        expected |= {s: 3 * sizes[s] for s in above}
        free -= above
    expected |= {s: level * weight[s] for s in free}
    assert {s: round(t, 6) for s, (_, t) in targets.items()} == {s: round(t, 6) for s, t in expected.items()}


def test_mix_keeps_columns_and_order(docs):
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    plan = {r.doc_id: len(r.positions) for r in mixing.plan(docs).collect()}
    counts = {}
    for r in mixed.collect():
        counts[r.doc_id] = counts.get(r.doc_id, 0) + 1
    assert all(counts.get(i, 0) == n * (2 if i == 5 else 1) for i, n in plan.items())


def test_tokens_keep_the_training_order_over_files(spark, docs, tmp_path):
    mix = corpus_pipeline.in_training_order(spark, docs.dropDuplicates(["doc_id"]), "")
    assert mix.columns == [*docs.columns, "training_position"]
    expected = [(r.training_position, r.doc_id) for r in mix.collect()]
    assert expected == sorted(expected) and len({p for p, _ in expected}) > 9
    mix.repartition(5).write.parquet(f"{tmp_path}/mix")
    tokens = corpus_pipeline.as_tokens(spark, spark.read.parquet(f"{tmp_path}/mix"), "")
    assert [(r.training_position, r.doc_id) for r in tokens.collect()] == expected
    tokens.write.parquet(f"{tmp_path}/tokens")
    again = spark.read.parquet(f"{tmp_path}/tokens").orderBy("training_position", "doc_id")
    assert [(r.training_position, r.doc_id) for r in again.collect()] == expected


def test_fingerprints_and_groups(docs, texts):
    def expected(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: expected(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_one_row_of_each_group_stays(spark):
    a, b = "alpha beta gamma delta eps", "quite another text with other words"
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (None, a), (None, a)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, a), (None, a)], key=str)


@pytest.mark.parametrize("pairs_up_to", [1, 1000])
def test_near_fingerprints_are_connected_either_way(spark, pairs_up_to):
    r = random.Random(1)
    centres = [r.getrandbits(64) for _ in range(5)]
    prints = sorted({c ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 3))) for c in centres for _ in range(40)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.links(spark.createDataFrame([(p,) for p in signed], "fp long"), 2, pairs_up_to).collect()

    def groups(pairs):
        low = {p: p for p in signed}
        for _ in signed:
            for a, b in pairs:
                low[a] = low[b] = min(low[a], low[b])
        return low

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert {tuple(sorted(p)) for p in found} <= set(near)
    assert groups(found) == groups(near)


def test_passages_over_fifty_words_are_found(spark):
    r = random.Random(2)
    text = lambda n: " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(n))
    shared, short, near = text(55), text(20), "again and " * 60
    rows = [(1, f"{text(80)} {shared} {text(30)}"), (2, f"{text(7)} {shared}{text(90)}"), (3, text(200)), (4, f"{text(50)} {short} {text(9)}"),
            (5, f"{short} {text(50)}"), (6, f"x {near}"), (7, f"other start {near}"), (8, None), (9, ""), (None, shared), (3, text(60))]
    got = {x.doc_id: x for x in passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == {2, 7} and got[2].passages[0].kept_doc_id == 1
    p, whole = got[2].passages[0], dict(rows[:2])[2]
    assert whole[p.start:p.end] in shared and got[2].text == whole[:p.start] + whole[p.end:]


@pytest.mark.parametrize("longest", [2, 9])
def test_passages_are_found_to_their_ends(spark, longest):
    r = random.Random(6)
    text = lambda n: " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyzéß", k=r.randint(2, longest))) for _ in range(n))
    rows, expected = [], {}
    for i in range(300):
        n = (29, 30, 31, 51, 60)[i % 5]
        shared, before = text(n), f"{text(r.randint(1, 40))} x1 "
        rows += [(i, f"{text(r.randint(0, 40))} y1 {shared} y2 {text(20)}"), (1000 + i, f"{before}{shared} x2 {text(20)}")]
        if n >= 30:
            expected[1000 + i] = [(len(before), len(before) + len(shared), n, i)]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: [tuple(p) for p in x.passages] for x in got} == expected


def test_passages_are_found_as_brute_force_does_in_any_wrapping(spark):
    """Short texts of few different words, so that short repeats also occur by chance. Later texts copy from the first 30."""
    r = random.Random(9)
    made = []
    for i in range(150):
        own = r.choices([f"w{k}" for k in range(60)], k=r.randint(0, 60) if i >= 30 else r.randint(40, 90))
        if i >= 30:
            other = made[r.randrange(30)]
            at = r.randrange(len(other) + 1)
            own[len(own) // 2:len(own) // 2] = other[at:at + r.randint(5, 70)]
        made.append(own)
    rows = [(i, "".join(w + r.choice([" ", "\n", "  ", " \t"]) for w in own)) for i, own in enumerate(made)]
    expected = {}
    for i, own in enumerate(made):
        earlier = {tuple(other[k:k + 16]) for other in made[:i] for k in range(len(other) - 15)}
        joined = []
        for k in range(len(own) - 15):
            if tuple(own[k:k + 16]) in earlier:
                joined = [*joined[:-1], (joined[-1][0], k + 16)] if joined and k <= joined[-1][1] else [*joined, (k, k + 16)]
        cut = {k for a, b in joined if b - a >= 30 for k in range(a, b)}
        if cut:
            expected[i] = [w for k, w in enumerate(own) if k not in cut]
    got = {x.doc_id: x.text.split() for x in passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected and len(expected) > 20


def test_secrets_in_all_layers():
    # All credentials here are made up for the test.
    plain = "token=abcdefgh12"
    b64 = lambda b: base64.b64encode(b).decode()
    cases = [plain, quote(plain, safe=""), "".join(f"\\u{ord(c):04x}" for c in plain), b64(plain.encode()),
             b64(gzip.compress(plain.encode())), b64(quote(b64(plain.encode())).encode()), b64(b64(plain.encode()).encode())]
    for case in cases:
        base, every = secrets.scan(f"né {case} end")
        assert [e for e in every if e[1] == 0] and bool(base) == (case == plain), case
        assert all(3 <= a < b <= 3 + len(case) for a, _, b in every)
    assert secrets.scan("secret=token:longvalue123") == ([], [])  # the first match is too short and uses up "token"
    assert secrets.scan("AKIA" + "B" * 11)[0] == [] and secrets.scan("f" * 32)[0] == [(0, 2, 32)]


def test_repeated_encoded_secret_is_found_at_each_place():
    line = base64.b64encode(b"token=abcdefgh12").decode()  # made up for the test
    _, every = secrets.scan(f"{line}\nand again\n{line}")
    second = len(line) + 11
    assert [(a, kind) for a, kind, _ in every] == [(0, 0), (second, 0)]


@pytest.mark.parametrize("before", ["https://host.example/cb/", "https://host.example/a-b_c/", "x/", "xy/", "xyz/"])
@pytest.mark.parametrize("after", ["", "/next/page-one", "?a=b"])
def test_secret_in_a_part_of_a_path(before, after):
    for plain in (b"token=abcdefgh1", b"token=abcdefgh12", b"token=abcdefgh123"):  # made up for the test
        part = base64.urlsafe_b64encode(plain).decode().rstrip("=")
        assert secrets.scan(before + part + after)[1] == [(len(before), 0, len(before) + len(part))]


@pytest.mark.parametrize("width", [64, 76])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n  "])
def test_secret_in_wrapped_base64(width, line_end):
    r = random.Random(4)
    noise = " ".join(f"{r.getrandbits(60):x}" for _ in range(40))
    plain = f"{noise[:width * 3 // 4 - 9]} token=abcdefgh12 {noise}"  # made up for the test; the line ends inside the secret
    for data in (plain.encode(), gzip.compress(f"{noise} {plain}".encode())):
        b64 = base64.b64encode(data).decode()
        wrapped = line_end.join(b64[i:i + width] for i in range(0, len(b64), width))
        (start, kind, end), = secrets.scan(f"see: {wrapped} end")[1]
        assert kind == 0 and 5 <= start < 5 + width < end <= 5 + len(wrapped)


def test_lines_with_a_secret_each_are_not_joined():
    lines = [base64.b64encode(f"token=abcdefgh{i}".encode()).decode() for i in range(3)]  # made up for the test
    every = secrets.scan("\n".join(lines) + "\nThe end")[1]
    assert every == [(21 * i, 0, 21 * i + 20) for i in range(3)]


def test_large_compressed_stretches_are_scanned_in_pieces(monkeypatch):
    monkeypatch.setattr(secrets, "PIECE", 1000)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    for at in (5, 990, 2500, 9000):
        plain = f"{'word ' * (at // 5)}token=abcdefgh12 {'more ' * 2000}"  # made up for the test
        packed = base64.b64encode(gzip.compress(plain.encode())).decode()
        assert secrets.scan(f"{packed} end")[1] == [(0, 0, len(packed))]


def test_layers_within_compressed_text_share_its_place():
    inner = quote("token=abcdefgh12 % done", safe="").replace("to", "%74o")  # made up for the test
    packed = base64.b64encode(gzip.compress(f"100% {inner} \\u0041KIA0123456789ABCDEF".encode())).decode()
    assert secrets.scan(f"see {packed}")[1] == [(4, 0, 4 + len(packed)), (4, 1, 4 + len(packed))]


def test_layer_that_decodes_to_itself_ends_the_search(monkeypatch):
    packed = base64.b64encode(gzip.compress(b"some text")).decode()
    monkeypatch.setattr(secrets, "_inflated", lambda data: [(0, len(data), packed)])
    assert secrets.scan(f"{packed} {packed}") == ([], [])


def test_secrets_rows(spark):
    made = spark.createDataFrame([(1, 'x password: "abcdefgh1"'), (2, None), (None, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in secrets.secrets(made).collect()}
    assert (rows[1].n_assign, rows[1].spans, rows[2].spans) == (1, "assign:2:22", "")
    assert rows[1].base_sha256 == hashlib.sha256(b"assign:2:22").hexdigest()


def test_languages_of_held_out_texts(spark, medium):
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = spark.read.parquet(f"{medium}/documents.parquet")
    model = language.train(rows.where("doc_id % 4 <> 1"), pieces, docs_per_language=60)
    held = rows.where("doc_id % 4 = 1")
    got = held.select("lang", language.identify(held, model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in got]) > 0.97
    odd = list(language.Scorer(model).predict([None, "", "12 ²!", "the", "x" * 500]))
    assert [p for p, _ in odd[:3]] == ["und"] * 3 and all(0 <= s <= 1 for _, s in odd) and odd[4][0] != "und"


def test_forward_sums_all_segmentations():
    s = language.Segmenter(["a", "ab", "b"])
    chances = np.array([[0.2], [0.3], [0.4], [0.1]])
    assert s.forward(["ab", "cb"], chances)[0][-1, :, 0] == pytest.approx([0.2 * 0.4 + 0.3, 0.1 * 0.4])


@pytest.mark.parametrize("length", [3, 32, 33, 90, 200])
def test_long_words_are_scored_whole(length):
    """Exact fractions over all ways to cut the word, whose probability is too small for a float."""
    pieces, word = ["a", "ab", "b", "abcab" * 4], ("abcab" * 40)[:length]
    chances = [Fraction(1, 7), Fraction(1, 90), Fraction(1, 5), Fraction(1, 1000), Fraction(1, 10**6)]
    ends = [Fraction(1)] + [Fraction(0)] * length
    for start in range(length):
        for end in range(start + 1, length + 1):
            piece = word[start:end]
            if piece in pieces or len(piece) == 1:
                ends[end] += ends[start] * chances[pieces.index(piece) if piece in pieces else -1]
    sums, scale = language.Segmenter(pieces).forward([word], np.array(chances, float)[:, None])
    assert np.log(sums[-1, 0, 0]) - scale[0, 0] == pytest.approx(math.log(ends[-1].numerator) - math.log(ends[-1].denominator))


def test_a_corpus_without_labels_is_not_dropped_silently(spark):
    rows = spark.createDataFrame([(1, "some words", None, "x")], "doc_id long, text string, lang string, found string")
    with pytest.raises(ValueError, match="learn languages"):
        corpus_pipeline.known_language(spark, rows, "")
    labelled = rows.unionByName(spark.createDataFrame([(i, "other words", "en", "y") for i in range(9)] + [(9, "", "en", "z")], rows.schema))
    kept = corpus_pipeline.known_language(spark, labelled, "")
    assert kept.columns == rows.columns and kept.where("found <> 'z'").count() == 10 == kept.count()


def test_tokens_match_the_tokenizers_library(spark, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(3)
    letters = [*"ab c'st\n\t\r  \x1c\x85\xa0\u200b0١²Ⅷéß漢😀\u0301न्\x00-.", "<|endoftext|>", " the", "'re", "'RE"]
    made = ["".join(r.choices(letters, k=r.randint(0, 60))) for _ in range(2000)] + [t or "" for t in texts.values()] + ["a" * 3000]
    theirs, ours = Tokenizer.from_file(path), bpe.Encoder(read_tokenizer(path))
    for text, ids in zip(made, ours.encode(made), strict=True):
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert ours.decode(ids) == theirs.decode(expected, skip_special_tokens=False)
    words = [w.encode() for t in made[:300] for w in t.split()] + [b"a", "é漢".encode() * 50]
    assert [ours.merge_one(w) for w in words] == ours.merge(words)
    rows = spark.createDataFrame([(1, "héllo"), (2, None)], "doc_id long, text string")
    back = bpe.decode(bpe.encode(rows, path).drop("text"), path).collect()
    assert {x.doc_id: x.text for x in back} == {1: "héllo", 2: ""}


def test_empty_tables(empty):
    path = os.environ["TOKENIZER_DIR"]
    model = language.train(empty, ["a"])
    for result in (lines.drop_repeated_lines(empty), mixing.plan(empty), mixing.mixed(empty), simhash.near_duplicates(empty),
                   passages.shared_passages(empty), secrets.secrets(empty), bpe.encode(empty, f"{path}/byte_bpe_50k.json"),
                   empty.select(language.identify(empty, model))):
        assert result.count() == 0
