"""URL filter: an ordered rule list first, a character language model for the rest.

Two variable-order Markov models over characters are counted from the URLs that
the rules accept and reject. Every other URL is judged by the difference of its
log-likelihoods under the two, divided by its length, against a threshold
calibrated on the scores of the URLs with a rule. Built-in functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.llm.frames import stored

ORDER = 4
#: Pseudo-count with which a context falls back on the next shorter one.
SMOOTHING = 2.0
#: Windows with at least this share of the characters, 2**17 at most, are sent to
#: every task; the others are joined.
MIN_SHARE = 2.0**-17
START, END = "\u0002", "\u0003"


@dataclass(frozen=True)
class UrlRule:
    """``host`` covers itself and its subdomains, ``path`` every path it begins."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _last(text: Column, n: int) -> Column:
    return F.substring(text, -n, n)


def _windows(urls: DataFrame) -> DataFrame:
    """Every character of a URL with the characters before it."""
    text = F.concat(F.lit(START * (ORDER - 1)), "host", "path", F.lit(END))
    at = F.sequence(F.lit(1), F.length(text) - (ORDER - 1))
    return urls.withColumn("gram", F.explode(F.transform(at, lambda i: F.substring(text, i, F.lit(ORDER)))))


def context_ratios(urls: DataFrame) -> DataFrame:
    """Log ratio of accepted to rejected probability for every window of the URLs.

    ``gram`` is a context of ORDER - 1 characters and its next character, ``n``
    how often it occurs. Each order is smoothed with the one below it, and the
    longest context that was seen with the character counts.
    """
    sides = ("allow", "block")
    counts = stored(
        _windows(urls.select("host", "path", "verdict"))
        .groupBy("gram")
        .agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("verdict") == s).alias(s) for s in sides)),
        "url_grams",
    )
    total = counts.agg(*(F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides)).first()
    known, below = counts.where("allow + block > 0"), None
    ratios, ratio = counts.select("gram", "n"), F.log("allow_p") - F.log("block_p")
    for n in range(1, ORDER + 1):
        level = known.groupBy(_last(F.col("gram"), n).alias("gram")).agg(*(F.sum(s).alias(s) for s in sides))
        if below is None:
            seen = {s: F.lit(total[s]) for s in sides}
            prior = {s: F.lit(1 / 256) for s in sides}
        else:
            context = Window.partitionBy(F.substring("gram", 1, n - 1))
            seen = {s: F.sum(s).over(context) for s in sides}
            prior = {s: F.col(f"{s}_below") for s in sides}
            shorter = below.select(F.col("gram").alias("shorter"), *(F.col(f"{s}_p").alias(f"{s}_below") for s in sides))
            level = level.join(shorter, _last(F.col("gram"), n - 1) == F.col("shorter"))
        level = level.select(
            "gram",
            *(((F.col(s) + SMOOTHING * prior[s]) / (seen[s] + SMOOTHING)).alias(f"{s}_p") for s in sides),
        )
        below = stored(level, "url_contexts")
        found = below.select(F.col("gram").alias(f"gram{n}"), ratio.alias(f"ratio{n}"))
        ratios = ratios.join(found, _last(F.col("gram"), n) == F.col(f"gram{n}"), "left")
    longest = F.coalesce(*(F.col(f"ratio{n}") for n in range(ORDER, 0, -1)), F.lit(0.0))
    return stored(ratios.select("gram", "n", longest.alias("ratio")), "url_ratios")


def judge_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """Host, path, fitting rule, verdict and score of every page.

    The longest fitting rule decides. Without one, a URL is allowed if its
    score reaches the threshold; if the rules accept or reject no URL at all,
    there is nothing to compare with and it is allowed. A null URL, or one
    without ``://``, has an empty host and path and is judged as such. Repeated
    rows are judged alike.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = [r.fits(F.col("host"), F.col("path")) for r in longest]
    pick = lambda value: F.coalesce(*(F.when(f, F.lit(value(r))) for f, r in zip(fits, longest)), F.lit(None).cast("string"))
    urls = urls.withColumns({"rule": pick(lambda r: r.name), "verdict": pick(lambda r: r.verdict)})
    urls = stored(urls.withColumn("row", F.monotonically_increasing_id()), "urls")

    ratios = context_ratios(urls)
    common = F.col("n") >= MIN_SHARE * (ratios.agg(F.sum("n")).first()[0] or 0)
    frequent = F.broadcast(ratios.where(common).select("gram", "ratio"))
    windows = _windows(urls.select("row", "host", "path")).select("row", "gram")
    rest = windows.join(frequent, "gram", "left_anti").join(ratios.where(~common).select("gram", "ratio"), "gram")
    sums = [part.groupBy("row").agg(F.sum("ratio").alias("total"), F.count(F.lit(1)).alias("chars")) for part in (windows.join(frequent, "gram"), rest)]
    scores = sums[0].unionByName(sums[1]).groupBy("row").agg((F.sum("total") / F.sum("chars")).alias("score"))
    scored = stored(urls.join(scores, "row"), "url_scores")
    spread = {r["verdict"]: r for r in scored.where("rule IS NOT NULL").groupBy("verdict").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd")).collect()}
    if len(spread) < 2:
        modelled = F.lit("allow")
    else:
        good, bad = spread["allow"], spread["block"]
        # Where both sides are equally many deviations away.
        widths = good["sd"] + bad["sd"] or 1.0
        share = good["sd"] / widths if good["sd"] + bad["sd"] else 0.5
        threshold = good["mean"] - share * (good["mean"] - bad["mean"])
        modelled = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", modelled).alias("verdict"), "score")
