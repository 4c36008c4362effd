"""Brute-force reference implementations of the corpus operators. A corpus is a dict of texts keyed by id."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

WHITESPACE = " \t\n\v\f\r"


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def shingles(text, width):
    tokens = words(ascii_lower(text))
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def jaccard_components(sets, threshold_pct):
    """Map each set's id to the minimum id in its connected component, linking at Jaccard >= ``threshold_pct``."""
    inverted_index = defaultdict(list)
    for key in sorted(sets):
        for element in sets[key]:
            inverted_index[element].append(key)
    overlaps = Counter()
    for keys, num_elements in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(keys, 2), num_elements))
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    labels = {key: key for key in sets}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def remove_duplicate_passages(texts, window_size):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for i in range(len(tokens) - window_size + 1):
            passage = " ".join(tokens[i : i + window_size])
            if passage in seen:
                removed_positions.update(range(i, i + window_size))
            seen.add(passage)
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
    return deduplicated


def remove_duplicate_lines(texts, min_chars=10):
    first_doc_by_line, deduplicated = {}, {}
    for doc_id in sorted(texts):
        lines = [
            (line, ascii_lower(line.strip(WHITESPACE)))
            for line in (texts[doc_id] or "").split("\n")
        ]
        deduplicated[doc_id] = [
            line
            for line, normalized in lines
            if len(normalized) < min_chars
            or first_doc_by_line.setdefault(normalized, doc_id) == doc_id
        ]
    return deduplicated


def split_host_and_path(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return ascii_lower(host), slash + path


def match_site_rule(url, patterns):
    host, path = split_host_and_path(url)
    rules = (split_host_and_path(f"://{pattern}") for pattern in patterns)
    matches = [
        domain + prefix
        for domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches, key=len, default=None)


def find_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spot_signatures(text, anchors, chain_length=2, distance=1):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    content_positions = [pos for pos, word in enumerate(tokens) if word not in anchors]
    signatures = {
        (
            tokens[pos - 1],
            *(
                tokens[chain_pos]
                for chain_pos in content_positions[
                    i : i + chain_length * distance : distance
                ]
            ),
        )
        for i, pos in enumerate(content_positions)
        if pos and tokens[pos - 1] in anchors
    }
    return signatures or {(word,) for word in tokens}
