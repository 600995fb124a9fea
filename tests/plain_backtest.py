"""A crossover backtest in plain Python, one order at a time."""

from __future__ import annotations


def plain_backtest(closes: dict[str, dict], short: int = 20, long: int = 30, year: int | None = None, cash: float = 10_000.0):
    """Total returns of the crossover and of buy-and-hold, and the trades filled.

    ``closes`` holds each ticker's closes by date. With a ``year``, signals come from
    all dates, but only that year is traded and valued.
    """
    within = lambda d: year is None or d.year == year
    closes = {t: {d: c for d, c in own.items() if year is None or d.year <= year} for t, own in closes.items()}
    closes = {t: own for t, own in closes.items() if own}
    days = sorted({d for c in closes.values() for d in c if within(d)})
    rank = sorted(closes, key=lambda t: (min(closes[t]), t))
    orders = []
    for t in rank:
        own, side = sorted(closes[t]), None
        for i in range(long - 1, len(own)):
            mean = lambda n: sum(closes[t][d] for d in own[i - n + 1:i + 1]) / n
            now = None if abs(mean(short) - mean(long)) <= 1e-9 * mean(long) else "BUY" if mean(short) > mean(long) else "SELL"
            if now and now != side:
                if within(own[i]):
                    orders.append((own[i], rank.index(t), t, now))
                side = now
    worth = lambda held: sum(n * closes[t][max(closes[t])] for t, n in held.items())
    left, held, trades = cash, dict.fromkeys(rank, 0), 0
    for day, _, t, side in sorted(orders):
        price = closes[t][day]
        n = int(min(10_000, 0.5 * (left + held[t] * price), left) // price) if side == "BUY" else -held[t]
        trades += n != 0
        left, held[t] = left - n * price, held[t] + n
    kept, bought = cash, {}
    for t in rank:
        if days[0] in closes[t]:
            bought[t] = int(cash / len(rank) // closes[t][days[0]])
            kept -= bought[t] * closes[t][days[0]]
    percent = lambda value: round((value / cash - 1) * 100, 2)
    return percent(left + worth(held)), percent(kept + worth(bought)), trades
