"""Brute-force reference implementations of the exact operators, computed over {doc_id: text} dicts."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def extract_ascii_words(text, pattern):
    return re.findall(pattern, (text or "").encode().lower())


def build_shingles(text, size):
    words = extract_ascii_words(text, rb"[^\x20\x09-\x0D]+")
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def near_duplicate_groups(texts, shingle_size, threshold_pct=80):
    shingles_by_doc = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    docs_by_shingle = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            docs_by_shingle[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (left, right), n_shared in Counter(
        pair
        for doc_ids in docs_by_shingle.values()
        for pair in combinations(doc_ids, 2)
    ).items():
        if (
            100 * n_shared
            >= threshold_pct
            * (len(shingles_by_doc[left]) + len(shingles_by_doc[right]) - n_shared)
            and right not in groups[left]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {
        (doc_id, len(shingles_by_doc[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def repeated_passages(texts, min_bytes):
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]
        removed_mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                removed_mask[start : start + min_bytes] = b"\x01" * min_bytes
        seen.update(substrings)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = (
            [run.span() for run in re.finditer(b"\x01+", removed_mask)],
            kept_bytes,
        )
    return results


def measure_contamination(texts, items, ngram_size):
    """Return the word count, matched word count and sorted matching benchmark item IDs for each document ID."""
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = extract_ascii_words(text, pattern)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            items_by_ngram[tuple(words[start : start + ngram_size])].add(str(item_id))
    lengths = set(map(len, items_by_ngram))
    results = {}
    for doc_id, text in texts.items():
        words = extract_ascii_words(text, pattern)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results[doc_id] = (len(words), len(matched_positions), sorted(matched_item_ids))
    return results
