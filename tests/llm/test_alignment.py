import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache, reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedlake.llm.alignment import (align, align_fragment, align_text, document_alignment, joined, stretch_fragment,
                                    stretches, with_link_counts)

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
PARTS = [" ", "\n", "a", "é", "1", "<|endoftext|>", "'s", "\t", "日本", " the", "ing", "<s>", "x. Y", "  ", "\x00", "🙂"]


@cache
def tokenizers():
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return (first, {i: name for name, i in first.get_vocab().items()},
            sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model"))


def plain_alignment(text):
    """Token lists and links of a text by one walk over its bytes."""
    if not text:
        return [], [], [], []
    first, spelt, second = tokenizers()
    # Byte-level names write each byte as one letter.
    a = [(i, len(spelt[i])) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())) for i in second.encode(text)]
    if sum(n for _, n in b) != len((" " + text).encode()):
        return [], [], [], []
    at, spans = 0, []
    for tokens in (a, b):
        at, found = 0, []
        for i, n in tokens:
            found.append((i, at, at + n))
            at += n
        spans.append(found)
    links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
    ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups = []
    for low, high in zip([0, *ends], ends):
        groups.append("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans))
    return spans[0], spans[1], groups, links


def made_up_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(n)]


def test_alignment_equals_a_plain_one():
    for text in [*made_up_texts(60, 1), "▁", "a ▁b", " ", "  "]:
        a, b, groups, links = plain_alignment(text)
        found = align_text(text, FOLDER, with_groups=True)
        assert (found.n_a, found.n_b, found.n_groups, found.n_links) == (len(a), len(b), len(groups), len(links))
        assert found.groups == ";".join(groups)
        assert dict(zip(found.codes.tolist(), found.times.tolist())) == Counter(x * 32768 + y for x, y in links)


def test_fragments_join_in_any_way():
    rng = random.Random(3)
    for text in made_up_texts(400, 2):
        parts = [stretch_fragment(*s, FOLDER) for s in stretches(text, rng.randint(1, 9))]
        left = align_fragment(reduce(joined, parts), True)
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at:at + 2] = [joined(*parts[at:at + 2])]
        assert str(align_fragment(parts[0], True)) == str(left) == str(align_text(text, FOLDER, True))


@pytest.mark.parametrize("most_pairs", [1 << 21, 20, 0])
def test_counts_over_all_documents(spark, scratch, most_pairs):
    texts = [*made_up_texts(60, 4), None, "", "a ▁b", "the same", "the same", " ".join(made_up_texts(40, 5))]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, rows int")
    align(docs, FOLDER, stretch_chars=30).write.parquet(f"{scratch}/{most_pairs}")
    aligned = spark.read.parquet(f"{scratch}/{most_pairs}")
    assert aligned.columns[:2] == ["doc_id", "rows"]
    plain = [plain_alignment(t) for t in texts]
    counts = Counter(pair for *_, links in plain for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = {i: (len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[0]] for x in links),
                    sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                for i, (a, b, groups, links) in enumerate(plain)}
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = with_link_counts(aligned, most_pairs).collect()
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in found} == expected and len(found) == len(texts)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert document_alignment(spark, scratch).collect() == []
