"""Brute-force reference implementations of the exact operators, for ``(id, text)`` rows."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def shingles(text: str | None, n_words: int = 5) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER))
    starts = range(max(len(words) - n_words, 0) + 1) if words else ()
    return {tuple(words[start : start + n_words]) for start in starts}


def jaccard_components(rows: list, n_words: int = 5, percent: int = 80) -> dict:
    """Map each id to its shingle count and the smallest id in its connected component."""
    shingle_sets = {doc_id: shingles(text, n_words) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    return {
        doc_id: (len(doc_shingles), find_root(doc_id))
        for doc_id, doc_shingles in shingle_sets.items()
    }


def exact_copies(rows: list) -> dict:
    """Map each id to its canonical id, duplicate group size, is-canonical flag and digest."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id))
    result = {}
    for content, group in groups.items():
        keep_id, digest = min(group)[1], hashlib.sha256(content.encode()).hexdigest()
        result |= {
            doc_id: (keep_id, len(group), doc_id == keep_id, digest)
            for _, doc_id in group
        }
    return result


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


def repeated_passages(rows: list, window: int = 50) -> dict:
    """Map each id to its removed ``(start, length)`` spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        ngrams = [
            data[offset : offset + window] for offset in range(len(data) - window + 1)
        ]
        removal_mask = bytearray(len(data))
        for offset, ngram in enumerate(ngrams):
            if ngram in seen:
                removal_mask[offset : offset + window] = b"\1" * window
        seen.update(ngrams)
        spans, offset = [], 0
        for is_removed, run in groupby(removal_mask):
            length = len(list(run))
            spans += [(offset, length)] * is_removed
            offset += length
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def merkle_leaf(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's inclusion proof (position and siblings per level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, position = divmod(leaf_idx // leaves_per_node, fanout)
            proof.append(
                (
                    position,
                    groups[group_idx][:position] + groups[group_idx][position + 1 :],
                )
            )
        nodes, leaves_per_node = [
            sha256(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def merkle_manifest(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Return ``(row, leaf, subroot, root, proof)`` for each ``(id, source, ...)`` row."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, merkle_leaf(row))
    )
    source_groups = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    subtrees = [
        merkle_tree(list(map(merkle_leaf, source_rows)), fanout)
        for source_rows in source_groups
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row, merkle_leaf(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]
