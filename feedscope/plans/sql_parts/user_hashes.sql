-- XXH64 with seed 0 of each user id's eight bytes, step by step as its specification gives it.
user_hashes AS (
    WITH primes AS (
        SELECT DISTINCT user_id, 18446744073709551616::UHUGEINT AS m,
               11400714785074694791::UHUGEINT AS p1, 14029467366897019727::UHUGEINT AS p2,
               1609587929392839161::UHUGEINT AS p3, 9650029242287828579::UHUGEINT AS p4,
               2870177450012600261::UHUGEINT AS p5
        FROM feed_actions
    ),
    lane AS (SELECT *, (user_id + m::HUGEINT)::UHUGEINT % m * p2 % m AS h FROM primes),
    merged AS (SELECT * REPLACE (xor(p5 + 8, ((h << 31) % m + (h >> 33)) * p1 % m) AS h) FROM lane),
    stirred AS (SELECT * REPLACE ((((h << 27) % m + (h >> 37)) * p1 + p4) % m AS h) FROM merged),
    mixed AS (SELECT * REPLACE (xor(h, h >> 33) * p2 % m AS h) FROM stirred),
    remixed AS (SELECT * REPLACE (xor(h, h >> 29) * p3 % m AS h) FROM mixed)
    SELECT user_id, xor(h, h >> 32)::HUGEINT AS user_hash FROM remixed
)
