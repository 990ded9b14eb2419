"""URL filtering by rules and by propagation over the link graph.

Rules decide the pages they fit.  They also seed two personalised PageRanks
over the links between hosts: trust flows along links from hosts that the rules
allow, distrust flows against them from hosts that the rules block, since a
page answers for what it links to.  A host whose distrust is large and outweighs
its trust is blocked wherever no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.session import shared_folder

#: ``(host, path, verdict)``; a rule fits its host and all subdomains.
Rule = tuple[str, str, str]
#: Absolute and protocol-relative link targets; group 1 is the target.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty for null and without ``://``.

    The host reaches from the first ``://`` to ``/``, ``?``, ``#`` or the end,
    the path from there to ``?``, ``#`` or the end.
    """
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def ruling(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest fitting rule, or null."""
    fitting = [F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
               for h, p, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fitting)


def host_links(pages: DataFrame, rules: list[Rule], html_col: str = "html") -> DataFrame:
    """``(src, dst, n, verdicts)``: links between different hosts, with their
    number of pages and what the rules say of their targets (empty where none
    fits).  ``pages`` has the page's own host as ``host``."""
    target = F.explode(F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1))))
    linked = pages.filter("host != ''").select(F.col("host").alias("src"), target.alias("url"))
    host, path = url_parts(F.concat(F.lit("x:"), F.regexp_replace("url", "^[^/]*", "")))
    return (linked.select("src", host.alias("dst"), path.alias("path")).filter("dst != '' AND src != dst")
            .withColumn("verdict", F.coalesce(ruling(F.col("dst"), F.col("path"), rules)["verdict"], F.lit("")))
            .groupBy("src", "dst").agg(F.count("*").alias("n"), F.collect_set("verdict").alias("verdicts")))


def seeded(verdicts: Column) -> Column:
    """What starts at a host whose pages have these verdicts, or null."""
    return (F.when(verdicts == F.array(F.lit("block")), "distrust")
            .when(F.array_contains(verdicts, "allow") & ~F.array_contains(verdicts, "block"), "trust"))


def propagate(links: DataFrame, seeds: DataFrame, *, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(way, host, score)``: personalised PageRank, for each ``way``, over its
    ``links`` (``way``, ``src``, ``dst``, ``n``) from its ``seeds`` (``way``,
    ``host``).  Every seed starts with ``1 - damping``, however many there are.
    Rounds go on until no host's score rises by more than ``tolerance``."""
    out = links.groupBy("way", "src").agg(F.sum("n").alias("total"))
    shares = links.join(out, ["way", "src"]).select("way", "src", "dst", (F.col("n") / F.col("total")).alias("part")).checkpoint()
    start = seeds.select("way", "host", F.lit(1 - damping).alias("score")).checkpoint()
    ranks, moving = start, True
    while moving:
        flow = (ranks.withColumnRenamed("host", "src").join(shares, ["way", "src"])
                .select("way", F.col("dst").alias("host"), (damping * F.col("score") * F.col("part")).alias("score")))
        after = flow.unionByName(start).groupBy("way", "host").agg(F.sum("score").alias("score")).checkpoint()
        moving = not (after.unionByName(ranks.withColumn("score", -F.col("score"))).groupBy("way", "host")
                      .agg(F.sum("score").alias("moved")).filter(F.col("moved") > tolerance).isEmpty())
        ranks = after
    return ranks


def judge_pages(pages: DataFrame, rules: list[Rule], *, threshold: float = 1.0, least_distrust: float = 0.1,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, host, path, rule, verdict, trust, distrust)`` for every row.

    ``verdict`` is that of the longest fitting rule.  Without one, the host is
    blocked if its distrust is at least ``least_distrust`` and exceeds
    ``threshold`` times its trust, else allowed.  By default, a single blocked
    host thus reaches hosts up to two links away that it shares with no other;
    several add up.  Distrust
    starts at hosts whose every page the rules block, trust at hosts with a
    page that they allow and none that they block.  Where the rows leave that
    open, as for a host without any, pages that other hosts link to count too.
    Null urls and html have an empty host and no links.  Repeated rows give
    repeated results.
    """
    shared_folder(pages.sparkSession)
    host, path = url_parts(F.col(url_col))
    parsed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    parsed = parsed.withColumn("ruling", ruling(F.col("host"), F.col("path"), rules))
    judged = parsed.drop("html").checkpoint()
    links = host_links(parsed, rules).checkpoint()
    own = (judged.filter("host != ''").select("host", F.coalesce("ruling.verdict", F.lit("")).alias("own"), F.lit(None).cast("string").alias("linked")))
    linked = links.select(F.col("dst").alias("host"), F.lit(None).cast("string").alias("own"), F.explode("verdicts").alias("linked"))
    # Sets of three values at most.
    ruled = (own.unionByName(linked).groupBy("host").agg(F.collect_set("own").alias("own"), F.collect_set("linked").alias("linked"))
             .select(F.coalesce(seeded(F.col("own")), seeded(F.array_union("own", "linked"))).alias("way"), "host")
             .filter("way IS NOT NULL"))
    ways = (links.select(F.lit("trust").alias("way"), "src", "dst", "n")
            .unionByName(links.select(F.lit("distrust").alias("way"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n")))
    scores = (propagate(ways, ruled).groupBy("host")
              .agg(*[F.coalesce(F.sum(F.when(F.col("way") == way, F.col("score"))), F.lit(0.0)).alias(way)
                     for way in ("trust", "distrust")]))
    scored = judged.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    distrusted = (F.col("distrust") >= least_distrust) & (F.col("distrust") > threshold * F.col("trust"))
    by_links = F.when(distrusted, "block").otherwise("allow")
    return scored.select(id_col, "host", "path", F.col("ruling.rule").alias("rule"),
                         F.coalesce("ruling.verdict", by_links).alias("verdict"), "trust", "distrust")
