"""User-facing report messages in Korean and English."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runaudit.functions.text import as_column

LOCALES = ("ko", "en")
DEFAULT_LOCALE = "ko"

# Maps each run scenario label to its localized summaries, in LOCALES order.
SUMMARIES = {
    "normal": (
        "실행이 끝까지 진행되었고 결과도 모든 검사를 통과했습니다.",
        "The job finished and its output met every check.",
    ),
    "stale": (
        "결과 데이터가 정책에서 허용하는 기간보다 오래되었습니다.",
        "The output is older than the policy allows.",
    ),
    "incomplete": (
        "입력에 있던 고객 가운데 일부가 결과에서 빠졌습니다.",
        "Some of the customers in the input are missing from the output.",
    ),
    "semantic_bug": (
        "코드가 문서로 정한 업무 규칙과 다르게 값을 계산합니다.",
        "The code computes its values in a way that the business rules forbid.",
    ),
    "runtime_failure": (
        "작업이 결과를 다 쓰기 전에 오류로 멈췄습니다.",
        "The job stopped with an error before it had written its output.",
    ),
}
SCENARIOS = tuple(SUMMARIES)
FALLBACK_SUMMARY = "The run has been audited; see its evidence for the details."


def message_key(scenario: Column | str) -> Column:
    """Return the scenario label if it is recognized, otherwise ``fallback``."""
    label = as_column(scenario)
    return F.when(label.isin(*SCENARIOS), label).otherwise("fallback")


def resolve_report_locale(locale: Column | str) -> Column:
    """Return the report locale: ``en`` on an exact match, otherwise the default."""
    return F.when(as_column(locale) == "en", "en").otherwise(DEFAULT_LOCALE)


def summary(scenario: Column | str, locale: Column | str) -> Column:
    """Return the localized report summary. It is based on the scenario label, whereas the verdict uses the metrics."""
    is_english = as_column(locale) == "en"
    cases = [
        F.when(
            as_column(scenario) == label,
            F.when(is_english, english_text).otherwise(korean_text),
        )
        for label, (korean_text, english_text) in SUMMARIES.items()
    ]
    return F.coalesce(*cases, F.lit(FALLBACK_SUMMARY))


def recommendation(verdict: Column | str) -> Column:
    """Return the recommended action for a verdict."""
    return F.when(as_column(verdict) == "PASS", "none").otherwise("review_and_rerun")
