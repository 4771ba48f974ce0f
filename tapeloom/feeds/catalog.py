"""Registry of all feeds."""

from tapeloom.feeds.index import INDEX_PRICE, TOTAL_RETURN
from tapeloom.feeds.institutions import FOREIGN_STOCKS, INSTITUTION_AMOUNTS
from tapeloom.feeds.large_traders import LARGE_TRADERS
from tapeloom.feeds.open_interest import NIGHT_TRADES, OPEN_INTEREST
from tapeloom.feeds.positions import POSITIONS
from tapeloom.feeds.put_call import PUT_CALL
from tapeloom.feeds.volatility_index import VOLATILITY_INDEX

FEEDS = (
    OPEN_INTEREST,
    NIGHT_TRADES,
    LARGE_TRADERS,
    POSITIONS,
    INDEX_PRICE,
    TOTAL_RETURN,
    INSTITUTION_AMOUNTS,
    FOREIGN_STOCKS,
    PUT_CALL,
    VOLATILITY_INDEX,
)

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
