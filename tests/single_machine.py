"""Plain sequential versions of computations that several test modules compare the jobs with."""

import heapq
import json
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import regex

from millrace.audit.trail import STATE_CHANGING_TOOLS
from millrace.learning.duckdb_sql import VALID_MOLECULES
from tests.support import read_dataset_rows, run_sql


def reference_duplicate_verdicts(calls, ttl_seconds):
    """Mark repeats the way a single service would, one request after the other."""
    requests = {
        (datetime.fromisoformat(ts), request_id, args, tool)
        for ts, _, request_id, _, tool, args, status, *_ in calls
        if status == "STARTED" and tool in STATE_CHANGING_TOOLS
    }
    anchors = {}
    for ts, request_id, args, tool in sorted(requests):
        try:
            key = tool, json.dumps(json.loads(args), sort_keys=True)
        except ValueError:
            key = tool, args
        is_repeat = key in anchors and ts - anchors[key][1] < timedelta(
            seconds=ttl_seconds
        )
        if not is_repeat:
            anchors[key] = request_id, ts
        yield request_id, tool, ts, is_repeat, *anchors[key]


def reference_kmeans(points, clusters, iterations):
    centroids = np.array(list(dict.fromkeys(map(tuple, points)))[:clusters])
    for _ in range(iterations):
        nearest = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        for cluster in np.unique(nearest):
            centroids[cluster] = points[nearest == cluster].mean(axis=0)
    return centroids, nearest


def reference_shortest_distances(graph, start):
    settled, waiting = {}, [(0, start)]
    while waiting:
        distance, vertex = heapq.heappop(waiting)
        if vertex not in settled:
            settled[vertex] = distance
            for other, weight in graph[vertex].items():
                heapq.heappush(waiting, (distance + weight, other))
    return settled


def expected_crossing(is_free):
    cells = [tuple(cell) for cell in np.argwhere(is_free).tolist()]
    free = set(cells)
    graph = {
        (r, c): dict.fromkeys(
            free & {(r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)}, 1
        )
        for r, c in cells
    }
    return len(cells), (
        reference_shortest_distances(graph, cells[0]).get(cells[-1], -1) + 1
        if cells
        else 0
    )


def load_usable_molecules(data_dir):
    return run_sql(f"WITH {VALID_MOLECULES} FROM usable", data_dir)[1]


def rank_chapter_words(data_dir, score):
    """Rank each chapter's words by `score(word, chapter, all chapters)`, one book at a time."""
    lexicon = read_dataset_rows(data_dir, "lexicon")
    stop = {row["form"] for row in lexicon if row["word_class"] == "stop"}
    nouns = [
        (row["form"], row["lemma"])
        for row in lexicon
        if row["word_class"] == "noun" and row["lemma"] is not None
    ]
    lemmas = dict(sorted(nouns, reverse=True))
    for book in read_dataset_rows(data_dir, "books"):
        pieces = regex.split(
            r"(?i)\bchapter\s{0,3}.{1,5}\b", (book["body"] or "")[655:]
        )
        chapters = [
            Counter(
                lemmas.get(w, w)
                for w in regex.findall(r"\p{L}+", piece.lower())
                if w not in stop
            )
            for piece in pieces
        ]
        for number, chapter in enumerate(chapters[1:], start=1):
            scores = {
                word: score(word, chapter, chapters)
                for word in chapter
                if word != (book["hero"] or "").lower()
            }
            best = sorted(scores, key=lambda word: (-round(scores[word], 9), word))[:10]
            yield from (
                (book["book_id"], number, i + 1, word, scores[word])
                for i, word in enumerate(best)
            )
