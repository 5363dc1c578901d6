"""Load public byte-level vocabularies from rank files in tiktoken format."""

import base64
import os
from pathlib import Path

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise the path to ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer file, or set TOKENIZER_DIR to a folder with {default_name}"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the mapping from token bytes to rank, which is also the token id. Only the driver needs the file.

    Defaults to the multilingual vocabulary under ``TOKENIZER_DIR``.
    """
    path = resolve_tokenizer_path(path, MULTILINGUAL_VOCAB_FILE)
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some single bytes, so it cannot spell every text"
        )
    return ranks
