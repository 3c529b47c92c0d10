"""Byte-level BPE encoding with ``tiktoken``, which is several times faster than ``tokenizers``.

``tokenizers`` merges adjacent tokens if the pair is in its merge list, earliest pair first. ``tiktoken``
merges any pair whose bytes form a token, lowest id first. The two agree if ids increase in merge order and
each token's bytes encode to that single token, since an unlisted pair that forms a token is then never adjacent.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from erari.llm.frames import cache_per_worker
from erari.llm.tokens import Encoder, Vocabulary, build_unicode_to_byte_map

# Byte-level BPE pre-tokenization pattern. Merges never cross the boundary between matches.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Longer runs without a word break fall back to ``tokenizers``, as they can overflow the ``tiktoken`` regex engine.
_MAX_RUN_LENGTH = 1 << 14


class RankedEncoder(Encoder):
    """Encoder for vocabularies that satisfy :func:`is_rank_based_bpe`. Special tokens are encoded as plain text."""

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        super().__init__(vocabulary, end_id, special_as_text=True)
        unicode_to_byte = build_unicode_to_byte_map()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if token_id not in added_tokens
        }
        self._ranked = tiktoken.Encoding(
            "ranked",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._of_plain_words = self._split

    def _one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._ids_of(text.decode(errors="replace")) for text in texts.to_pylist()
        ]
        return np.concatenate([np.zeros(0, np.int32), *encoded]), np.array(
            [len(ids) for ids in encoded], np.int64
        )

    def _ids_of(self, text: str) -> np.ndarray:
        if len(text) > _MAX_RUN_LENGTH:
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
        return self._ranked.encode_to_numpy(text, disallowed_special=()).view(np.int32)


def is_rank_based_bpe(vocabulary: Vocabulary) -> bool:
    """Return whether this is a byte-level BPE whose ids determine every merge and whose added tokens are all special."""
    if not vocabulary.in_chunks:
        return False
    definition = json.loads(vocabulary.definition.value)
    model = Tokenizer.from_str(vocabulary.definition.value).model
    token_to_id = definition["model"]["vocab"]
    added_tokens = definition["added_tokens"]
    # Older files store each merge pair as a single space-separated string.
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in definition["model"]["merges"]
    ]
    regular_tokens = sorted(
        token_to_id.keys() - {token["content"] for token in added_tokens},
        key=token_to_id.get,
    )
    return (
        all(token["special"] for token in added_tokens)
        and not definition["model"].get("ignore_merges")
        and {ord(token) for token in regular_tokens if len(token) == 1}
        == build_unicode_to_byte_map().keys()
        and [token for token in regular_tokens if len(token) > 1] == merged_tokens
        and all(len(model.tokenize(token)) == 1 for token in merged_tokens)
    )


def make_worker_encoder(
    spark: SparkSession, vocabulary: Vocabulary, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for the fastest compatible encoder, cached per worker. Special tokens are encoded as plain text."""
    if is_rank_based_bpe(vocabulary):
        return cache_per_worker(spark, lambda: RankedEncoder(vocabulary, end_id))
    return cache_per_worker(
        spark, lambda: Encoder(vocabulary, end_id, special_as_text=True)
    )
