"""Public tokenizer files, read on the driver and shipped to the tasks."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from importlib.metadata import version

from pyspark import Broadcast
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's bytes on every executor, its kind and version digest."""

    content: Broadcast
    library: str
    digest: str

    def load(self):
        """The library's own tokenizer object, built inside the task."""
        if self.library == "sentencepiece":
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(model_proto=self.content.value)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        return tokenizers.Tokenizer.from_str(self.content.value.decode("utf-8"))


def read_tokenizer(spark: SparkSession, path: str) -> TokenizerFile:
    """``.model`` files belong to sentencepiece, ``.json`` files to tokenizers."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as file:
        content = file.read()
    digest = hashlib.sha256(content + f"{library} {version(library)}".encode()).hexdigest()
    return TokenizerFile(spark.sparkContext.broadcast(content), library, digest)


def default_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
