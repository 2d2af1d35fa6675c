"""Token ids of whole texts, each distinct word of a batch encoded once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate, batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A text may be cut before a single blank or line end between two other
# characters: no tokenizer here joins what lies before such a cut with what
# lies after it. Texts with any other white space are encoded as one piece;
# those with empty lines are cut at blanks only.
RARE_SPACE = re.compile("[" + "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n") + "\u180e]")
LETTERS = re.compile("[A-Za-z]*")  # a cut before ASCII punctuation is as safe
FIRST = "\x1c"  # marks a text's first word, which has no blank before it


def uneven_space(text: str) -> bool:
    """Whether a text has white space other than single blanks and line ends
    between words."""
    blanks = text[:1] == " " or text[-1:] == " " or "  " in text or " \n" in text or "\n " in text
    return blanks or RARE_SPACE.search(text) is not None


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids.

    A process keeps the ids of the last ``remembered`` to 2 * ``remembered``
    words from batch to batch; that affects speed and memory alone. Strings of special tokens
    in a text are ordinary text.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        # How the model sees a blank before a word, and whether in lower case.
        normal = self.tokenizer.normalizer.normalize_str(" Ab") if self.tokenizer.normalizer else " Ab"
        (sample, _), *_ = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        self.blank, self.lower = sample[:-2], sample.endswith("ab")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        texts = [t or "" for t in texts]
        uneven = [i for i, t in enumerate(texts) if uneven_space(t)]
        out = dict(zip(uneven, self._ids([texts[i] for i in uneven]), strict=True))
        even = [i for i in range(len(texts)) if i not in out]
        for some in batched(even, 50_000):
            out |= zip(some, self._by_word([texts[i] for i in some]), strict=True)
        return [out[i] for i in range(len(texts))]

    def _by_word(self, texts: list[str]) -> list[bytes]:
        """Words are split, numbered and put back as arrays; only each
        distinct one is looked up."""
        marked = pa.array([FIRST + (t if "\n\n" in t else t.replace("\n", " \n")) for t in texts], pa.large_string())
        split = pc.split_pattern(marked, " ")
        words = split.flatten().dictionary_encode()
        held = self._words(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, held), np.int64, len(held)) // 4
        ids, starts = np.frombuffer(b"".join(held), "<u4"), np.cumsum(sizes) - sizes
        number = words.indices.to_numpy()
        lengths = sizes[number]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        placed = ids[np.repeat(starts[number] - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = split.offsets.to_numpy()
        return [placed[a:b].tobytes() for a, b in pairwise(ends[offsets - offsets[0]].tolist())]

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, encoded unless remembered."""
        found, rest = list(map(self.known.get, words)), []
        for i, ids in enumerate(found):
            if ids is None:
                word = words[i]
                ids = self.older.get(word)
                if ids is None:
                    ids = self._plain(word)
                if ids is None:
                    rest.append(i)
                else:
                    self.known[word] = found[i] = ids
        pieces = [w[1:] if w[:1] == FIRST else w if w[:1] == "\n" else " " + w for w in (words[i] for i in rest)]
        for i, ids in zip(rest, self._ids(pieces), strict=True):
            self.known[words[i]] = found[i] = ids
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        return found

    def _plain(self, word: str) -> bytes | None:
        """The ids of a word that begins with ASCII letters and has no other
        characters than ASCII. The model takes the letters as they are, at half the cost of
        the whole way through the tokenizer."""
        if not word.isascii():
            return None
        start, lead = (b"", "") if word[:1] == FIRST else (self._part("\n"), "") if word[:1] == "\n" else (b"", self.blank)
        body = word[1:] if word[:1] in (FIRST, "\n") else word
        end = b""
        if not body.isalpha():
            letters = LETTERS.match(body).end()
            if not letters or body[letters : letters + 1].isdigit():
                return None
            end, body = self._part(body[letters:]), body[:letters]
        if self.lower:
            body = body.lower()
        return start + array("I", [t.id for t in self.model.tokenize(lead + body)]).tobytes() + end

    def _part(self, text: str) -> bytes:
        """The ids of a part that no blank comes before, remembered as well."""
        key = FIRST + text
        if key not in self.known:
            self.known[key] = self._ids([text])[0]
        return self.known[key]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        out = []
        for some in batched(pieces, 5_000):
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)]
            flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            out += [flat[4 * a : 4 * b] for a, b in pairwise(accumulate(map(len, ids), initial=0))]
        return out


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordTokenizer(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
