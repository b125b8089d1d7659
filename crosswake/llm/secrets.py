"""Detect credentials and use ownership counts to separate live ones from widely copied examples.

Regex patterns find candidates. Distinct repositories and owners are then counted per candidate
hash across the corpus: a tutorial key appears under many unrelated owners, while a leaked key
appears under a single owner, however often that owner repeats it. Only hashes of the secrets are
shuffled.

Matches of the `BASE_KINDS` are always reported. Matches of the looser patterns are reported only
if they are `live` or `shared`, since a copy under a second owner does not make a leak safe.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from crosswake.llm.batches import map_texts, sanitize_text
from crosswake.llm.frames import checkpoint

# Maps each kind to (regex, minimum secret length). The secret is the last capture group, or the
# whole match if the regex has no groups.
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
    "prefixed": (
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+",
        20,
    ),
    "bearer": (r"\b(?:Bearer|Basic) ([A-Za-z0-9+/_.=-]+)", 16),
    "url": (r"://[^\s/:@]+:([^\s/@]+)@", 8),
    "opaque": (r"[A-Za-z0-9+/_-]{32,}=*", 32),
}
KINDS = tuple(PATTERNS)
BASE_KINDS = KINDS[:3]

_PLACEHOLDER = re.compile(r"example|sample|dummy|changeme|your|xxxx", re.IGNORECASE)
_POSITION_FIELDS = ("start", "end", "secret_start", "secret_end")
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            **dict.fromkeys(_POSITION_FIELDS, pa.int32()),
            "digest": pa.binary(),
            "looks_random": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The `repository` and `owner` column names, and the thresholds for classifying examples.

    The first matching rule determines the verdict:

    | Verdict     | Condition                                                                  |
    | ----------- | -------------------------------------------------------------------------- |
    | example     | at least `example_owners` owners, or multiple owners and at least          |
    |             | `example_repositories` repositories                                        |
    | placeholder | the value does not look random                                             |
    | shared      | more than one owner                                                        |
    | live        | at most one owner                                                          |
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 5
    example_repositories: int = 100

    def verdict(self) -> Column:
        n_owners = col("n_owners")
        n_repositories = col("n_repositories")
        is_widely_copied = (n_owners > 1) & (
            n_repositories >= self.example_repositories
        )
        return (
            when((n_owners >= self.example_owners) | is_widely_copied, "example")
            .when(~col("looks_random"), "placeholder")
            .when(n_owners > 1, "shared")
            .otherwise("live")
        )


def find_secrets(
    documents_df: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's `doc_id` and its `findings`, sorted by start offset and then `KINDS` order.

    Each finding has a `kind`, the match span (`start`, `end`), the secret value's span
    (`secret_start`, `secret_end`), `n_repositories`, `n_owners` and a `verdict`. Offsets are in
    code points and ends are exclusive. Matches of the same kind never overlap.

    Null or empty text has no findings. Null owners and repositories are not counted, and duplicate
    rows do not increase either count. Long texts are scanned in full, extra columns are ignored
    regardless of name, and empty input produces empty output.
    """
    matches = map_texts(
        "text", _scan_for_secrets, from_arrow_type(_CANDIDATES_TYPE).simpleString()
    )
    scanned_df = checkpoint(
        documents_df.select(
            "doc_id",
            col(ownership.repository).alias("repository"),
            col(ownership.owner).alias("owner"),
            matches.alias("candidates"),
        ).withColumn("row", monotonically_increasing_id())
    )
    candidates_df = scanned_df.select(
        "row",
        "repository",
        "owner",
        posexplode("candidates").alias("place", "candidate"),
    ).select("row", "repository", "owner", "place", "candidate.*")
    ownership_counts_df = checkpoint(
        candidates_df.groupBy("digest", "owner")
        .agg(count_distinct("repository").alias("n"))
        .groupBy("digest")
        .agg(F.sum("n").alias("n_repositories"), F.count("owner").alias("n_owners"))
    )

    finding = struct("kind", *_POSITION_FIELDS, "n_repositories", "n_owners", "verdict")
    sorted_findings = sort_array(
        collect_list(struct("place", finding.alias("finding")))
    )
    findings_df = (
        candidates_df.join(ownership_counts_df.hint("merge"), "digest")
        .withColumn("verdict", ownership.verdict())
        .where(col("kind").isin(*BASE_KINDS) | col("verdict").isin("live", "shared"))
        .groupBy("row")
        .agg(sorted_findings.finding.alias("findings"))
    )
    joined_df = scanned_df.join(findings_df.hint("merge"), "row", "left")
    return joined_df.select("doc_id", coalesce("findings", array()).alias("findings"))


def redact(
    text: Column | str, findings: Column | str, mask: str = "[SECRET]"
) -> Column:
    """Replace each non-example secret with `mask`, using a single mask for overlapping secrets."""
    content = sanitize_text(text)

    def mask_span(acc: Column, span: Column) -> Column:
        gap = content.substr(acc.end + 1, span.start - acc.end)
        appended = when(span.start >= acc.end, concat(acc.text, gap, lit(mask)))
        end = greatest(acc.end, span.end)
        return struct(appended.otherwise(acc.text).alias("text"), end.alias("end"))

    def get_secret_span(finding: Column) -> Column:
        return struct(
            finding.secret_start.alias("start"), finding.secret_end.alias("end")
        )

    to_redact = F.filter(findings, lambda finding: finding.verdict != "example")
    redacted = aggregate(
        sort_array(transform(to_redact, get_secret_span)),
        struct(lit("").alias("text"), lit(0).alias("end")),
        mask_span,
        lambda acc: concat(acc.text, substr(content, acc.end + 1)),
    )
    return when(isnotnull(text), coalesce(redacted, text))


def _looks_random(secret: str) -> bool:
    """Return whether the secret looks randomly generated.

    It must mix digits and letters, contain no placeholder keyword, and have a Shannon entropy of
    at least 2.5 bits per character.
    """
    probabilities = [count / len(secret) for count in Counter(secret).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    has_digits_and_letters = any(map(str.isdigit, secret)) and any(
        map(str.isalpha, secret)
    )
    return has_digits_and_letters and entropy >= 2.5 and not _PLACEHOLDER.search(secret)


def _scan_for_secrets(texts: pa.Array) -> pa.Array:
    """Prefilter texts with Arrow's fast regex matcher, then get match offsets with Python's `re`."""
    matches = np.column_stack(
        [pc.match_substring_regex(texts, pattern) for pattern, _ in PATTERNS.values()]
    )
    candidates = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(matches.any(axis=1)):
        candidates[row] = _find_candidates(
            texts[row].as_py(), np.compress(matches[row], KINDS).tolist()
        )
    return pa.array(candidates, _CANDIDATES_TYPE)


def _find_candidates(text: str, kinds: list[str]) -> list[tuple]:
    """Find candidate secrets, skipping looser matches that earlier kinds already fully cover."""
    candidates = []
    covered = np.zeros(len(text), bool)
    for kind in kinds:
        pattern, min_length = PATTERNS[kind]
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= min_length and (
                kind in BASE_KINDS or not covered[start:end].all()
            ):
                covered[start:end] = True
                secret = text[start:end]
                digest = hashlib.sha256(secret.encode()).digest()[:16]
                candidates.append(
                    (kind, *match.span(), start, end, digest, _looks_random(secret))
                )
    return sorted(candidates, key=lambda candidate: candidate[1])
