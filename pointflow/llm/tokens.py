"""Token ids of whole Arrow batches of texts, by the tokenizers library.

The tokenizers served here split texts at white space before anything else, so the ids
of a text are those of its words in a row. Each distinct word is encoded once for each
Python worker, without the marks at its end. The store of known words is emptied when it
has grown to ``MOST_WORDS``, about 100 MB.
"""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointflow.llm.words import text_bytes

MOST_WORDS = 500_000
MARKS = string.punctuation.encode()
TOGETHER = 200
#: Texts with these are not lower-cased early: a special token, or marks that join letters.
_AS_IT_IS = r"<\||[\x{0300}-\x{036F}]"
_known: dict[str, dict[bytes, bytes]] = {}
_tokenizers: dict[str, object] = {}


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encode_words(new: list[bytes], path: str) -> dict[bytes, bytes]:
    """Ids of each word as little-endian 32-bit values; several words are encoded at a time."""
    from tokenizers import Tokenizer

    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[path] = Tokenizer.from_file(path)
    lines = [[w.decode() for w in new[i : i + TOGETHER]] for i in range(0, len(new), TOGETHER)]
    found: list[bytes] = []
    for line, encoded in zip(lines, _tokenizers[path].encode_batch([" ".join(x) for x in lines], add_special_tokens=False)):
        ids = np.array(encoded.ids, "<u4")
        begins = np.array([a for a, _ in encoded.offsets], np.int64)
        lengths = np.array([len(w) + 1 for w in line])
        edges = np.searchsorted(begins, np.concatenate([[0], np.cumsum(lengths)]))
        found += [ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
    return dict(zip(new, found))


def encode(texts: pa.Array, path: str, end_id: int) -> list[bytes]:
    """The ids of each text followed by ``end_id``, as little-endian 32-bit values; a null is empty."""
    data, offsets = text_bytes(texts)
    small = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    kept = pc.fill_null(pc.match_substring_regex(texts, _AS_IT_IS), False).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(kept):
        small[offsets[i] : offsets[i + 1]] = data[offsets[i] : offsets[i + 1]]
    lower = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(small))
    split = pc.ascii_split_whitespace(lower)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    known = _known.setdefault(path, {})
    if len(known) > MOST_WORDS:
        known.clear()
    whole = {}
    if new := [w for w in distinct if w not in known]:
        # Marks after an ASCII letter or digit get ids of their own, so the many words that differ in them share their
        # letters' ids. After any other character they may belong to one run of marks with it, so the word stays whole.
        cores = [core if (core := w.rstrip(MARKS))[-1:].isalnum() and b"<|" not in w else w for w in new]
        tails = [w[len(core) :] for w, core in zip(new, cores)]
        if unknown := list({*cores, *tails}.difference(known)):
            known.update(_encode_words(unknown, path))
        whole = {w: known[core] + known[tail] for w, core, tail in zip(new, cores, tails) if tail}
    ids = np.empty(len(distinct), object)
    ids[:] = [whole[w] if w in whole else known[w] for w in distinct]
    words = ids[coded.indices.to_numpy()].tolist()
    end, edges = np.array([end_id], "<u4").tobytes(), np.concatenate([[0], np.cumsum(counts)]).tolist()
    return [b"".join(words[a:b]) + end for a, b in zip(edges[:-1], edges[1:])]
