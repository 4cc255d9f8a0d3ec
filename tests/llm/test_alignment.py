"""Token alignment against a plain one that goes through every document byte by byte."""

import hashlib
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from pointflow.llm import alignment
from pointflow.llm.tokens import tokenizer_path

RANKS, MODEL = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model")


def byte_of_character():
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain_alignment(texts):
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b, characters = sentencepiece.SentencePieceProcessor(model_file=MODEL), byte_of_character()
    groups = []
    for text in texts:
        own = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            shown = [[bytes(characters[c] for c in a.id_to_token(i)) for i in ids[0]], []]
            for i in ids[1]:
                piece = b.id_to_piece(i)
                shown[1].append(bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode())
            if b"".join(shown[0]) == b"".join(shown[1]) == b" " + text.encode():
                at, left, right = [0, 0], [], []
                for x, token in zip(ids[0], shown[0]):
                    left.append(x)
                    at[0] += len(token)
                    while at[1] < at[0]:
                        right.append(ids[1].pop(0))
                        at[1] += len(shown[1].pop(0))
                    if at[0] == at[1]:
                        own.append((left, right))
                        left, right = [], []
        groups.append(own)
    links = [[(x, y) for left, right in own for x in left for y in right] for own in groups]
    count = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    digest = lambda own: hashlib.sha256(";".join("|".join(",".join(map(str, s)) for s in g) for g in own).encode()).hexdigest() if own else ""
    return [
        (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(pairs), sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs), digest(own))
        for own, pairs in zip(groups, links)
    ]


def test_alignment_equals_the_plain_one(spark):
    # Invented texts, with odd characters, special tokens' strings, long runs and repeats.
    rng = random.Random(5)
    parts = ["the", "tokenization", "Übergröße", "  ", "\n", "\t\t", "<|endoftext|>", "</s>", "<0x0A>", "émue", "की", "😀", "1234567", "don't", "....", "_", "x" * 40, " ", "中文字", "\r\n"]
    texts = [None, "", " ", "   ", "a", "▁", "ﬁx", "\x00", " " * 50, "=" * 99]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    rows = [(i // 2 or None, t, "x") for i, t in enumerate(texts)]
    result = alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string, piece string"), RANKS, MODEL).collect()
    expected = [(i, *row) for (i, _, _), row in zip(rows, plain_alignment(texts))]
    order = lambda rows: sorted(rows, key=lambda r: tuple(map(str, r)))
    assert order(map(tuple, result)) == order(expected)
    assert sum(r.n_a > 0 for r in result) > 140


def test_an_empty_table_gives_an_empty_one(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS, MODEL).count() == 0


def test_texts_without_tokens_have_zeros(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, alignment.align_documents(docs, RANKS, MODEL).collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]


def test_counts_are_not_gathered_in_lists(spark, capsys):
    """Spark would hold the lists of many pieces of the corpus at once."""
    alignment.align_documents(spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), RANKS, MODEL).explain()
    assert "collect_list" not in capsys.readouterr().out
