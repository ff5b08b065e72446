"""Pure-Python reference implementations of the operators, for small inputs only."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
START, END = ("start",), ("end",)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(LOWER))


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ngrams(tokens, ngram_size):
    return [
        tuple(tokens[i : i + ngram_size]) for i in range(len(tokens) - ngram_size + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def text_statistics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = ngrams(tokens, 8)
    counts = Counter(windows)
    repeated = {
        i + j
        for i, window in enumerate(windows)
        if counts[window] > 1
        for j in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text, shingle_size):
    tokens = lower_words(text)
    return frozenset(ngrams(tokens, min(shingle_size, len(tokens))) if tokens else ())


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def jaccard_groups(texts, shingle_size, threshold):
    """Compare all pairs and return (shingle count, component ID) keyed by document ID."""
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    min_similarity = Fraction(str(threshold))

    def is_similar(left, right):
        sizes = sorted([len(left), len(right)])
        overlap = len(left & right) if sizes[0] >= min_similarity * sizes[1] else 0
        return (
            overlap
            and Fraction(overlap, len(left) + len(right) - overlap) >= min_similarity
        )

    edges = [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    return {
        doc_id: (len(sets[doc_id]), root)
        for doc_id, root in components(sets, edges).items()
    }


def benchmark_hits(texts, items, ngram_size):
    """Map each document ID to (word count, words covered by benchmark n-grams, sorted item IDs)."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = alphanumeric_words(text)
        for ngram in ngrams(tokens, min(ngram_size, len(tokens))) if tokens else ():
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        tokens = alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (
            len(tokens),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return result


class NgramModel:
    """Token counts by context. Subclasses implement ``probability(context, token)``."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][token] += 1

    def events(self, text):
        tokens = [START, *lower_words(text), END]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i]

    def tally(self, context_len):
        same_order = [
            counts
            for context, counts in self.after.items()
            if len(context) == context_len
        ]
        return Counter(count for counts in same_order for count in counts.values())

    def log10(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))

    def add_one_log10(self, text):
        counts = self.after[()]
        divisor = counts.total() + len(counts) + 1
        return sum(
            math.log10((counts[token] + 1) / divisor) for _, token in self.events(text)
        )


class Katz(NgramModel):
    @cache
    def factors(self, context_len):
        n = self.tally(context_len)
        for k in (5, 4, 3, 2):
            if (
                all(n[r] for r in range(1, k + 1))
                and (correction := (k + 1) * n[k + 1] / n[1]) < 1
            ):
                adjusted = {r: (r + 1) * n[r + 1] / n[r] for r in range(1, k + 1)}
                discounts = {
                    r: (adjusted[r] / r - correction) / (1 - correction)
                    for r in adjusted
                }
                if all(0 < factor < 1 for factor in discounts.values()):
                    return discounts
        return {1: 0.5}

    @cache
    def shares(self, context):
        counts = self.after.get(context, Counter())
        factors = self.factors(len(context))
        divisor = counts.total() + all(
            count not in factors for count in counts.values()
        )
        return {
            token: count * factors.get(count, 1) / divisor
            for token, count in counts.items()
        }

    @cache
    def backoff(self, context):
        seen_probs = self.shares(context)
        lower_order_mass = (
            sum(self.probability(context[1:], token) for token in seen_probs)
            if context
            else 0
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, token):
        if token in self.shares(context):
            return self.shares(context)[token]
        return self.backoff(context) * (
            self.probability(context[1:], token) if context else 1
        )


class KneserNey(NgramModel):
    def __init__(self, texts, order):
        super().__init__(texts, order)
        continuation_counts = defaultdict(Counter)
        for context, counts in self.after.items():
            if context:
                continuation_counts[context[1:]].update(counts.keys())
        self.after.update(continuation_counts)

    @cache
    def discounts(self, context_len):
        n = self.tally(context_len)
        if all(n[r] for r in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [r - (r + 1) * y * n[r + 1] / n[r] for r in (1, 2, 3)]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    @cache
    def shares(self, context):
        counts = self.after.get(context, Counter())
        discounts = self.discounts(len(context))
        total = counts.total()
        return {
            token: (count - discounts[min(count, 3)]) / total
            for token, count in counts.items()
        }

    @cache
    def freed(self, context):
        return 1 - sum(self.shares(context).values())

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.after[()]) + 1)
        )
        return (
            self.shares(context).get(token, 0) + self.freed(context) * lower_order_prob
        )
