"""Normalised words of a text, split as a tokenizer file says."""

from __future__ import annotations

import json
import re

import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Tokenizer


class WordSplitter:
    """Normaliser and word pattern of a tokenizer file, applied to whole texts at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in self.spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(pattern)
        self.ascii_pattern = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def words(self, text: str) -> list[str]:
        """Normalised words; names of special tokens are words of their own."""
        if "<|" in text:
            return [w for part in self.special_pattern.split(text)
                    for w in ([part] if part in self.special else self.word_pattern.findall(self.normalize(part)))]
        if text.isascii():
            return self.ascii_pattern.findall(text.lower())
        return self.word_pattern.findall(self.normalize(text))

    def spelled(self, word: str) -> list[str]:
        """The word in the vocabulary's symbols: bytes, each written as one character."""
        return [word] if word.isascii() and word.isalnum() else [part for part, _ in self._split(word)]


def share_file(documents: DataFrame, path: str) -> str:
    """Send a file to every executor; returns the name that ``shared_file`` takes there."""
    documents.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def shared_file(name: str) -> str:
    return SparkFiles.get(name)
