"""Item-level and order-level reporting categories."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.feed_rules import UNDEFINED
from orderloom.functions.text import first_match

FOOD = "F&B"
GROCERY = "Grocery"
AGRICULTURE = "Agriculture"
OTHERS = "Others"
MULTI_CATEGORY = "Multi Category"


@dataclass(frozen=True)
class SellerRule:
    """Assigns `category` to items whose seller id contains `seller`, or equals it if `exact` is set.

    The rule applies only when the consolidated category is null, unless `always` is set.
    """

    seller: str
    category: str
    exact: bool = False
    always: bool = False

    def applies(self) -> Column:
        seller = F.col("seller_np")
        matches = seller == self.seller if self.exact else seller.contains(self.seller)
        return (
            matches if self.always else matches & F.isnull("item_consolidated_category")
        )


@dataclass(frozen=True)
class CategoryRules:
    """Seller rules in priority order, split into those evaluated before and after the agriculture check."""

    before_agriculture: tuple[SellerRule, ...] = ()
    after_agriculture: tuple[SellerRule, ...] = ()

    @classmethod
    def from_settings(cls, settings: dict[str, list[dict]]) -> "CategoryRules":
        """Build from parsed JSON such as `{"after_agriculture": [{"seller": "freshco", "category": "Grocery"}]}`."""
        return cls(
            **{
                group: tuple(SellerRule(**rule) for rule in rules)
                for group, rules in settings.items()
            }
        )


# Single-category sellers that often omit the category from their records.
DEFAULT_RULES = CategoryRules(
    before_agriculture=(
        SellerRule("hub.zunkabite.example/partner", FOOD, exact=True),
        SellerRule("ovenquill", FOOD),
    ),
    after_agriculture=(
        SellerRule("krishvolo", AGRICULTURE, always=True),
        SellerRule("sabzorra", GROCERY),
        SellerRule("tavomeal", FOOD),
    ),
)


def item_category(rules: CategoryRules = DEFAULT_RULES) -> Column:
    """Return a feed row's category, never null. An empty consolidated category maps to food regardless of seller."""
    consolidated_category = F.col("item_consolidated_category")
    raw_category = F.col("item_category")
    return first_match(
        [
            (consolidated_category == "", FOOD),
            *((rule.applies(), rule.category) for rule in rules.before_agriculture),
            (
                consolidated_category.startswith("Agri")
                | F.col("domain_code").contains("AGR"),
                AGRICULTURE,
            ),
            *((rule.applies(), rule.category) for rule in rules.after_agriculture),
            (raw_category.isin(FOOD, GROCERY), raw_category),
            (raw_category.isNull(), UNDEFINED),
        ],
        otherwise=F.coalesce(consolidated_category, F.lit(OTHERS)),
    )


def order_category(category_list: Column) -> Column:
    """Derive an order's category from its comma-separated list. Any list with both food and undefined maps to food."""
    return (
        F.when(category_list.contains(FOOD) & category_list.contains(UNDEFINED), FOOD)
        .when(category_list.contains(","), MULTI_CATEGORY)
        .otherwise(category_list)
    )
