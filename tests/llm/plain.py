"""Naive reference implementations of the corpus operators, and test data for them."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
WHITESPACE_DELIMITED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PUNCTUATION_DELIMITED_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Synthetic texts covering edge cases in word splitting, line splitting and character handling.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "A",
    "...",
    "12 34",
    "a\x00b \x1c c\x7f",
    "ÉCOLE école İ ß",
    "no break space\u0085next line",
    "😀 😀😀 é",
    "日本語のテキスト",
    "x" * 5000,
    "one\r\none\r\n\r\n one\none\n",
)


def generate_text(seed, num_words, vocabulary=5000):
    """Generate text by sampling synthetic words uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words in `text` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.random()}"
    return " ".join(words)


def tokenize_words(text, pattern=WHITESPACE_DELIMITED_WORD):
    return pattern.findall(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def build_ngrams(words, n):
    """Return all word n-grams. A non-empty input with fewer than `n` words gives a single shorter n-gram."""
    return [
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    ]


def compute_contamination(texts, benchmark_items, ngram_size=10):
    """Yield each text's word count, contaminated word positions and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in benchmark_items:
        for ngram in build_ngrams(
            tokenize_words(item_text, PUNCTUATION_DELIMITED_WORD), ngram_size
        ):
            item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for text in texts:
        words = tokenize_words(text, PUNCTUATION_DELIMITED_WORD)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), matched_positions, sorted(map(str, matched_ids - {None}))


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def near_duplicates(documents, shingle_size, threshold_pct=80):
    """Map each doc_id to (n_shingles, component_id) using brute-force pairwise Jaccard similarity."""
    shingles = {
        doc_id: set(build_ngrams(tokenize_words(text), shingle_size))
        for doc_id, text in documents
    }

    def is_similar(left, right):
        return (
            left
            and 100 * len(left) >= threshold_pct * len(right)
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        )

    sorted_ids = sorted(shingles, key=lambda doc_id: len(shingles[doc_id]))
    roots = find_connected_components(
        shingles,
        [
            pair
            for pair in combinations(sorted_ids, 2)
            if is_similar(*map(shingles.get, pair))
        ],
    )
    return {doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles}


def text_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for `text`."""
    text = text or ""
    words = WHITESPACE_DELIMITED_WORD.findall(text)
    lines = [
        line for line in text.split("\n") if WHITESPACE_DELIMITED_WORD.search(line)
    ]
    ngrams = build_ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
