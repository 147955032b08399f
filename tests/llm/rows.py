"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """Documents 0, 1, ... with the given texts; other columns are NULL."""
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)


def components(nodes, links):
    """Smallest node reachable from each node, by repeated search."""
    near = {n: set() for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    lowest = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in lowest:
                lowest[n] = start
                todo += near[n]
    return lowest
