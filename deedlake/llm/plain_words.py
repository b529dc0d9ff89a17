"""Pre-tokenization of plain words: letters with optional trailing punctuation, as in most prose.

A tokenizer that lowercases and then splits letters from punctuation, such as CLIP's, encodes
"Word," as the ids of "word" and ",". Such variants can share one cached encoding of their letters.
"""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Latin and Cyrillic letters that are unchanged by NFC and lowercase to a single letter in this set.
_LETTER_RANGES = ["AZ", "az", "ÀÖ", "Øö", "øį", "ıſ", "Ѐџ"]
LETTERS = "".join(
    chr(code)
    for first, last in _LETTER_RANGES
    for code in range(ord(first), ord(last) + 1)
)
_PLAIN_WORD_PATTERN = f"^[{LETTERS}]*[{re.escape(string.punctuation)}]*$"
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def can_split(tokenizer_config: dict) -> bool:
    """Return whether ``split`` is known to preserve the token ids produced by this tokenizer."""
    return (
        tokenizer_config.get("normalizer")
        == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and tokenizer_config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and not any(
            token["normalized"] or re.match(_PLAIN_WORD_PATTERN, token["content"])
            for token in tokenizer_config.get("added_tokens", [])
        )
    )


def split(words: pa.Array) -> pa.Array:
    """Split each word into two pieces: the lowercased letters and the punctuation for a plain word,
    or the unchanged word and an empty string otherwise."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    words = pc.if_else(is_plain, pc.utf8_lower(words), words)
    letter_bytes = pc.binary_length(pc.ascii_rtrim(words, string.punctuation))
    _, offsets_buffer, data_buffer = words.buffers()
    piece_offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1).repeat(2)[
        :-1
    ]
    piece_offsets[1::2] += pc.if_else(
        is_plain, letter_bytes, pc.binary_length(words)
    ).to_numpy()
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(piece_offsets), data_buffer
    )


def is_letters(pieces: pa.Array) -> np.ndarray:
    """Return a boolean mask of the pieces from ``split`` that are the letters of a plain word."""
    return pc.match_substring_regex(pieces, f"^[{LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )
