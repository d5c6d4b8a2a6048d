"""Business settings of the funding reconciliation.

Every value that the programme office may change (the horizon, the filters on
project lines, the reporting labels, the change-order metric rules) lives in
one frozen object, so that operators stay free of domain constants and a run
can be repeated with other settings.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LabelRule:
    """One entry of the first-match decision list that names a programme.

    A rule applies when the line's category equals ``category`` and every
    present test passes: ``wp_like`` / ``wp_equals`` on the work program code
    (case-insensitive LIKE / exact), ``pid_in`` on the PID code and
    ``pid_not`` (the PID is null or differs).  ``wp_or_pid`` makes the WP
    test and the PID test alternatives instead of both being required.
    """

    category: str
    label: str
    wp_like: str | None = None
    wp_equals: str | None = None
    pid_in: tuple[str, ...] = ()
    pid_not: str | None = None
    wp_or_pid: bool = False


@dataclass(frozen=True)
class MetricRule:
    """Change-order metric name pattern (case-insensitive LIKE) and its value."""

    pattern: str
    value: str


# Fixed reporting labels of the statewide and division programmes, in the
# order they are tried for a project line.
DEFAULT_LINE_LABELS: tuple[LabelRule, ...] = (
    LabelRule("6", "Bridge Division"),
    LabelRule("8", "Traffic Division"),
    LabelRule("9", "Transportation Alternatives Flex Program", wp_like="%FX",
              pid_in=("BRA", "TE", "SRS"), wp_or_pid=True),
    LabelRule("9", "Transportation Alternatives Flex IIJA Program", wp_like="%JA"),
    LabelRule("9", "Transportation Alternatives Program - Non-TMAs", wp_like="%TP", pid_not="TM"),
    LabelRule("10", "Supplemental Transportation Projects"),
    LabelRule("10CR", "Carbon Reduction Program - Statewide", wp_equals="10CBNS"),
    LabelRule("11", "Rider 11B Program", wp_equals="16B11"),
    LabelRule("11", "Cost Overruns/Change Orders", wp_equals="COCO"),
)

# Categories whose target-sheet label is replaced by a fixed programme label.
DEFAULT_TARGET_LABELS: tuple[tuple[str, str], ...] = (
    ("6", "Bridge Division"),
    ("8", "Traffic Division"),
    ("10", "Supplemental Transportation Projects"),
)

# Change-order metrics renamed before anything else (pattern, new name).
DEFAULT_METRIC_RENAMES: tuple[MetricRule, ...] = (
    MetricRule("4_URBAN%", "4_URBAN_CONNECTIVITY_ALL"),
    MetricRule("11_BORDER%", "11_RIDER_11($2.1B)"),
)

# Change-order metric families summed per district (pattern, family name).
DEFAULT_METRIC_FAMILIES: tuple[MetricRule, ...] = (
    MetricRule("2%", "2_METRO/URBAN"),
    MetricRule("8%", "8_TRAFFIC"),
    MetricRule("10%", "10_SUPPLEMENTAL"),
)

# Refinement of a change-order category by metric name: (category, pattern, refined).
DEFAULT_METRIC_CATEGORIES: tuple[tuple[str, str, str], ...] = (
    ("4", "4_U%", "4U"),
    ("4", "4_R%", "4R"),
    ("11", "11_DISTRICT_SAF%", "11SF"),
    ("11", "11_PES", "11ES"),
)

# Fixed labels of change-order metrics, tried in order (pattern, label).
DEFAULT_METRIC_LABELS: tuple[MetricRule, ...] = (
    MetricRule("11_COCO", "Cost Overruns/Change Orders"),
    MetricRule("11_RI%", "Rider 11B Program"),
    MetricRule("10_S%", "Supplemental Transportation Projects"),
    MetricRule("9_TAP_F%", "Transportation Alternatives Flex Program"),
    MetricRule("9_TAP_ST%", "Transportation Alternatives Program - Non-TMAs"),
    MetricRule("8_%", "Traffic Division"),
    MetricRule("6_%", "Bridge Division"),
)

# Manual change-order districts forced onto a label: (district, abbreviation, name).
DEFAULT_DISTRICT_OVERRIDES: tuple[tuple[str, str, str], ...] = (
    ("[BMT] JHORTS MPO", "HOU/BMT", "HGAC MPO"),
)


@dataclass(frozen=True)
class Programme:
    """Settings of one reconciliation run."""

    base_year: int = 2026
    horizon_years: int = 10
    fiscal_year_start_month: int = 9
    cancelled_stages: tuple[str, ...] = ("CANCELLED", "CANCELED")
    funding_group: str = "Construction"
    approval_status: str = "Approved"
    excluded_categories: tuple[str, ...] = ("CAN", "PPD", "RL")
    # Lettings that count as awarded: an actual date, base year, not right of way.
    right_of_way_category: str = "ROW"
    # Alternative-delivery answers that mean design-build.
    design_build_values: tuple[str, ...] = ("yes", "potential")
    design_build: str = "DB"
    design_bid_build: str = "DBB"
    # A misspelt organisation name matching this pattern is replaced by the one
    # lookup description that matches it.
    mpo_repair_pattern: str = "%south%"
    line_labels: tuple[LabelRule, ...] = DEFAULT_LINE_LABELS
    target_labels: tuple[tuple[str, str], ...] = DEFAULT_TARGET_LABELS
    marker_label: str = "TOTAL"
    collapsed_target_categories: tuple[str, ...] = ("8",)
    # Target routing allowances: label type OTHER is accepted for these scopes.
    other_allowed: tuple[tuple[str, str], ...] = (
        ("9", "Division"), ("11", "Division"),
        ("6", "Statewide"), ("8", "Statewide"), ("10", "Statewide"), ("10CR", "Statewide"),
    )
    exception_nonzero_categories: tuple[str, ...] = ("2", "4U", "11ES")
    exception_pooled_categories: tuple[str, ...] = ("4R", "12")
    exception_other_categories: tuple[str, ...] = ("10CR",)
    # Statewide pools: category -> (exact pool label or None, pool label prefix or None).
    pools: tuple[tuple[str, str | None, str | None], ...] = (
        ("4R", None, "Statewide"),
        ("12", "Statewide Strategic Priority", None),
    )
    member_exclusion_prefix: str = "Statewide"
    dropped_category: str = "3"
    metric_renames: tuple[MetricRule, ...] = DEFAULT_METRIC_RENAMES
    metric_families: tuple[MetricRule, ...] = DEFAULT_METRIC_FAMILIES
    metric_categories: tuple[tuple[str, str, str], ...] = DEFAULT_METRIC_CATEGORIES
    metric_labels: tuple[MetricRule, ...] = DEFAULT_METRIC_LABELS
    district_overrides: tuple[tuple[str, str, str], ...] = DEFAULT_DISTRICT_OVERRIDES
    change_order_file_pattern: str = ".*change_orders.*"
    null_tokens: tuple[str, ...] = ("", "NULL", "null")
    reject_mismatch: str = "Category & Work Program Mismatch"
    reject_missing_mpo: str = "Missing MPO Description for MPO Category"
    reject_other: str = "Other Error, Needs further investigation"

    @property
    def last_year(self) -> int:
        return self.base_year + self.horizon_years - 1

    @property
    def years(self) -> list[int]:
        return list(range(self.base_year, self.last_year + 1))


DEFAULT = Programme()
