"""Business rules: code lists, thresholds and defaults, all overridable.

The defaults are the operator's production rules. They are plain data so that a job can be
rerun with a changed rule without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The date tenure and order validity are measured at, unless a run names another.
DEFAULT_AS_OF = dt.date(2024, 2, 1)

# Business brands (sm_name): broadband, digital TV, interactive TV and a TV brand.
BROADBAND_BRAND = "珠江宽频"
KEPT_BRANDS = ("珠江宽频", "数字电视", "互动电视", "甜果电视")
# Brands left out of the brand label: analogue cable and a legacy product.
EXCLUDED_LABEL_BRANDS = ("模拟有线电视", "番通")
# Subscriber statuses (run_name): active, paused by customer, suspended for arrears,
# closed by customer.
KEPT_STATUSES = ("正常", "主动暂停", "欠费暂停", "主动销户")


@dataclass(frozen=True)
class CleaningRules:
    """Which raw rows are kept by the cleaning jobs."""

    # Customer grades EA级-EE级 are special (internal or test) accounts.
    special_grade_pattern: str = "^E[ABCDE]级"
    special_owner_codes: tuple[str, ...] = ("02", "09", "10")
    kept_brands: tuple[str, ...] = KEPT_BRANDS
    kept_statuses: tuple[str, ...] = KEPT_STATUSES
    # Plausible viewing sessions last 20 s to 5 h, both ends included (milliseconds).
    min_duration_ms: float = 20000.0
    max_duration_ms: float = 18000000.0
    # res_type of live TV; live sessions starting and ending on whole minutes are machine-made.
    live_res_type: str = "0"


@dataclass(frozen=True)
class LabelRules:
    """Code mappings, band edges and defaults of the eight profile labels."""

    broadband_brand: str = BROADBAND_BRAND
    # Content category of a fee code; the first matching entry wins, anything else is 其他.
    # OY starts with the letter O, as billed.
    content_categories: tuple[tuple[tuple[str, ...], str], ...] = (
        (("0J", "0B", "OY"), "直播"),
        (("0X",), "应用"),
        (("0T",), "付费频道"),
        (("0W", "0L", "0Z", "0K"), "宽带"),
        (("0D",), "点播"),
        (("0H",), "回看"),
        (("0U",), "有线电视收视费"),
    )
    content_other: str = "其他"
    # TV spend bands, left-closed: [-inf, 26.3), [26.3, 46.3), [46.3, 66.3), [66.3, inf).
    tv_spend_edges: tuple[float, ...] = (26.3, 46.3, 66.3)
    tv_spend_names: tuple[str, ...] = ("电视超低消费", "电视低消费", "电视中等消费", "电视高消费")
    tv_spend_null: str = "未知"
    # Broadband spend bands, right-closed: (-inf, 29], (29, 48], (48, inf).
    bb_spend_edges: tuple[float, ...] = (29.0, 48.0)
    bb_spend_names: tuple[str, ...] = ("宽带低消费", "宽带中消费", "宽带高消费")
    bb_spend_null: str = "无宽带消费"
    brand_names: tuple[str, ...] = ("互动电视", "数字电视", "甜果电视", "珠江宽频")
    brand_other: str = "其他"
    excluded_brands: tuple[str, ...] = EXCLUDED_LABEL_BRANDS
    # Tenure bands in years, right-closed, and the names new, established, long-standing.
    tenure_names: tuple[str, ...] = ("新用户", "中等用户", "老用户")
    tv_tenure_edges: tuple[float, ...] = (9.0, 13.0)
    bb_tenure_edges: tuple[float, ...] = (8.0, 14.0)
    tenure_null: str = "未知"
    # Broadband counts as active with this force value and service code.
    broadband_in_effect: str = "宽带生效"
    broadband_sm_code: str = "b0"
    # Retention prediction 1.0 and 0.0: retain, do not retain; anything else unknown.
    retain_names: tuple[str, str] = ("挽留用户", "不挽留用户")
    retain_unknown: str = "未知"
    # Orders: the empty package is no product; main offers have these flags.
    empty_package: str = "空包"
    main_mode_time: str = "Y"
    main_offertype: str = "0"
    main_prodstatus: str = "YY"
    # Defaults of the wide table for subscribers a label has no row for.
    defaults: dict[str, str] = field(
        default_factory=lambda: {
            "content_label": "无消费",
            "tv_spend_label": "无电视消费",
            "bb_spend_label": "无宽带消费",
            "brand_label": "未知品牌",
            "tv_tenure_label": "未知",
            "bb_tenure_label": "无宽带",
            "retain_label": "未知",
            "product_label": "无有效产品",
        }
    )


@dataclass(frozen=True)
class ModelRules:
    """Retention model: labels, split and solver settings."""

    # Status values giving training label 0.0 (left) and 1.0 (active and watching).
    negative_statuses: tuple[str, ...] = ("主动暂停", "主动销户")
    positive_status: str = "正常"
    feature_columns: tuple[str, ...] = ("avg_spend", "tenure", "avg_daily_hours")
    seed: int = 42
    train_percent: int = 80
    max_iter: int = 50
    reg_param: float = 0.01
    tol: float = 1e-6
    # Fixed benchmark scorer on unscaled features, used where a reproducible score is needed:
    # margin = 0.01 * avg_spend + 0.05 * tenure + 40 * avg_daily_hours - 1.25.
    fixed_weights: tuple[float, ...] = (0.01, 0.05, 40.0)
    fixed_intercept: float = -1.25


PROFILE_LABELS = (
    "content_label",
    "tv_spend_label",
    "bb_spend_label",
    "brand_label",
    "tv_tenure_label",
    "bb_tenure_label",
    "retain_label",
    "product_label",
)
