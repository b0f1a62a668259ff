"""Extract the main text of web pages using per-host consensus.

Pages from the same host share a few templates. Each page votes for the path of its most likely
article container, and a second pass extracts the text at the consensus path. This corrects pages
where a short article appears next to longer content.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.outline import Block, Container, Outline, outline
from ledgerspark.llm.tasks import Columns, map_slices
from ledgerspark.llm.workspace import get_process_workspace, temporary
from ledgerspark.operators.skew import skew_join

# Minimum fraction of a host's pages that must vote for a path. This caps consensus paths per host.
MIN_SHARE = 0.1

# Weight of a container's text in its parent's score, and score multipliers based on markup.
_PARENT_SHARE = 0.5
_HINT_BONUS, _ARTICLE_BONUS = 1.25, 1.5
_BOILERPLATE_PENALTY = 0.01

# Minimum text length for an article inside boilerplate, such as a form that wraps the whole page.
_WRAPPED_CHARS = 200

# Link density above which a container inside an article is treated as a menu.
_MENU_LINK_DENSITY = 0.8

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def score_containers(page: Outline) -> dict[Container, float]:
    """Score each container as an article candidate, based on the length of its non-link text.

    Text weight decays with nesting depth, but an ``article`` element counts all its text in full.
    """
    weighted_chars = dict.fromkeys(page.containers, 0.0)
    for block in page.blocks:
        weighted_chars[block.container] += len(block.text) - block.link_chars
    total_chars, scores = dict(weighted_chars), {}
    for container in reversed(page.containers):
        parent, kind = container.parent, container.kind
        if parent and container.furniture > parent.furniture:
            scores[container] = 0.0
            continue
        if parent:
            weighted_chars[parent] += _PARENT_SHARE * weighted_chars[container]
            total_chars[parent] += total_chars[container]
        if kind.tag == "article":
            score = _ARTICLE_BONUS * total_chars[container]
        else:
            score = weighted_chars[container] * (
                _HINT_BONUS if kind.suggests_article else 1
            )
        if container.furniture:
            score *= _BOILERPLATE_PENALTY * (
                kind.suggests_article and score >= _WRAPPED_CHARS
            )
        scores[container] = score
    return scores


def _container_path(container: Container | None) -> str:
    steps = []
    while container:
        steps.append(container.kind.step)
        container = container.parent
    return " > ".join(reversed(steps))


def _get_article_blocks(page: Outline, best: Container) -> list[Block]:
    """Return the blocks of ``best`` and matching containers, plus any headline directly above."""
    parts = [best]
    # An article may span several containers of the same kind. A bare tag is too generic to match on.
    if best.kind.step not in ("div", "td", "table"):
        signature = (best.paths[1], best.kind, best.parent and best.parent.kind)
        parts = [
            part
            for part in page.containers
            if (part.paths[1], part.kind, part.parent and part.parent.kind) == signature
        ]
    blocks = [block for part in parts for block in page.blocks[part.first : part.last]]
    link_excess = defaultdict(float)
    for block in blocks:
        link_excess[block.container] += block.link_chars - _MENU_LINK_DENSITY * len(
            block.text
        )
    menus = {
        node
        for node, excess in link_excess.items()
        if excess > 0 and node.kind.tag == "div"
    }
    menus.difference_update(parts)
    preceding = page.blocks[max(parts[0].first - 1, 0) : parts[0].first]
    headline = [
        block
        for block in preceding
        if block.tag == "h1" and block.container is best.parent
    ]
    return [
        block
        for block in headline + blocks
        if block.container.furniture == best.furniture and block.container not in menus
    ]


def extract_page_text(
    page: Outline, consensus_paths: Sequence[int]
) -> tuple[str, str, bool]:
    """Extract text at the first matching consensus path, falling back to the top-scoring container.

    Returns the text, the container's path and whether a consensus path was used.
    """
    by_path = defaultdict(list)
    for container in page.containers:
        for path in container.paths:
            by_path[path].append(container)
    consensus_matches = next(
        (by_path[path] for path in consensus_paths if path in by_path), None
    )
    best = max(consensus_matches or page.containers, key=score_containers(page).get)
    text = "\n".join(block.text for block in _get_article_blocks(page, best))
    return text, _container_path(best), consensus_matches is not None


def _collect_path_votes(batch: pa.RecordBatch) -> Columns:
    """Return each page's container ``paths`` and two path ``votes`` (null if it has no content)."""
    paths, votes = [], []
    for html in batch["html"].to_pylist():
        page = outline(html or "")
        scores = score_containers(page)
        best = max(page.containers, key=scores.get)
        paths.append(
            list({path for container in page.containers for path in container.paths})
        )
        votes.append(best.paths if scores[best] > 0 else None)
    return {"host": batch["host"], "paths": paths, "votes": votes}


def find_consensus_paths(pages: DataFrame, min_share: float) -> tuple[DataFrame, int]:
    """Return the ranked consensus paths (``winners``) for each ``host``, and the host count.

    A path qualifies with votes from at least two pages, ``min_share`` of the host's pages and half
    of the pages that contain it. Specific paths rank above general ones, which are a fallback for
    names that vary between pages. Paths are then ranked by vote ratio, so that a wrapper selected
    in one template does not override the article container of another.
    """
    ddl = "host bigint, paths array<bigint>, votes array<bigint>"
    with temporary(pages.sparkSession) as workspace:
        path_votes_df = workspace.save(
            map_slices(pages, _collect_path_votes, ddl, "html")
            .filter("votes is not null")
            .select("host", "votes", F.explode("paths").alias("path"))
            .groupBy("host", "path")
            .agg(
                F.expr("count_if(array_contains(votes, path)) as votes"),
                F.expr("count(1) as pages"),
                F.expr("any(path = votes[1]) as is_general"),
            )
            .filter("votes > 0")
        )
        host_totals_df, num_hosts = workspace.save_counted(
            path_votes_df.filter("is_general")
            .groupBy("host")
            .agg(F.sum("votes").alias("voters"))
        )
        sort_key = "struct(is_general, -votes / pages, -votes, path)"
        consensus_df = (
            skew_join(
                path_votes_df.filter("votes > 1"),
                host_totals_df,
                ["host"],
                num_hosts,
                "inner",
            )
            .filter(f"votes >= {min_share}D * voters and 2 * votes >= pages")
            .groupBy("host")
            .agg(F.expr(f"sort_array(collect_list({sort_key})).path as winners"))
        )
        return get_process_workspace(pages.sparkSession).save_counted(consensus_df)


def _extract_batch(batch: pa.RecordBatch) -> Columns:
    pairs = zip(batch["html"].to_pylist(), batch["winners"].to_pylist(), strict=True)
    results = [
        extract_page_text(outline(html or ""), consensus_paths or ())
        for html, consensus_paths in pairs
    ]
    texts, paths, by_consensus = zip(*results, strict=True)
    passthrough = {name: batch[name] for name in ("page_id", "url")}
    return passthrough | {"text": texts, "path": paths, "by_consensus": by_consensus}


def extract_main_text(
    pages: DataFrame,
    min_share: float = MIN_SHARE,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract each page's article, removing boilerplate (menus, adverts, forms, scripts, comments).

    Returns, for each row, ``page_id``, ``url``, ``text`` (one block per line), ``n_chars``, the
    source container's ``path`` and whether that path was chosen ``by_consensus``.

    Null or empty HTML yields empty text and does not vote. All other HTML is parsed in full, however
    long or malformed. Pages with no host in their URL or no consensus path fall back to their
    top-scoring container. Ties are broken by document order for containers and by smallest hash for
    paths. Null ids are preserved, duplicate rows each vote and produce an output row, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    url = F.col(url_col).cast("string")
    host = F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))
    keyed_df = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"),
        url.alias("url"),
        F.when(host != "", F.xxhash64(host)).alias("host"),
        F.col(html_col).cast("string").alias("html"),
    )
    consensus_df, num_hosts = find_consensus_paths(
        keyed_df.filter("host is not null").select("host", "html"), min_share
    )
    joined_df = skew_join(
        keyed_df, consensus_df, ["host"], num_hosts, extra_bytes=int(2 * 8 / min_share)
    )
    ddl = "page_id bigint, url string, text string, path string, by_consensus boolean"
    return map_slices(joined_df.drop("host"), _extract_batch, ddl, "html").selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) as n_chars",
        "path",
        "by_consensus",
    )
