"""Brute-force reference implementations of the signal calculations, to verify the Spark jobs."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction


def is_usable(close):
    return close is not None and abs(close) < 1e12


def trailing_means(closes, length):
    exact_closes = [
        (
            Fraction(Decimal(repr(close)).quantize(Decimal("1e-8"), ROUND_HALF_UP))
            if is_usable(close)
            else None
        )
        for close in closes
    ]
    frames = [
        exact_closes[max(end - length, 0) : end]
        for end in range(1, len(exact_closes) + 1)
    ]
    non_null_frames = [
        [value for value in frame if value is not None] for frame in frames
    ]
    return [sum(values) / len(values) if values else None for values in non_null_frames]


def signal_rows(bars, fast_len, slow_len):
    """Return the expected signal table rows, without ``load_ts``, for bars with unique keys."""
    rows = []
    for symbol in {bar["symbol"] for bar in bars}:
        days, closes = zip(
            *sorted((b["date"], b["close"]) for b in bars if b["symbol"] == symbol)
        )
        means = list(
            zip(trailing_means(closes, fast_len), trailing_means(closes, slow_len))
        )
        signals = [
            "BUY" if None not in pair and pair[0] > pair[1] else "SELL"
            for pair in means
        ]
        for day, pair, signal, label in zip(
            days, means, signals, signals[1:] + signals[-1:]
        ):
            averages = [None if mean is None else float(mean) for mean in pair]
            rows.append(
                (symbol, day, *averages, signal, label, f"ma_{fast_len}_{slow_len}_v1")
            )
    return rows


def exponential_means(closes, length):
    mean, means = None, []
    for close in closes:
        if is_usable(close):
            mean = close if mean is None else mean + (close - mean) * 2 / (length + 1)
        means.append(mean)
    return means
