-- t_statistics with p_value. Put as t = sqrt(df) * cot(angle), the density is a power of sin(angle),
-- which is integrated by the tanh-sinh rule.
t_tests AS (
    SELECT *, 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * list_sum([
                  sin(edge / (1 + exp(-pi() * sinh(k / 64)))) ** (df - 1)
                  * edge * pi() / 4 * cosh(k / 64) / cosh(pi() / 2 * sinh(k / 64)) ** 2 / 64
                  FOR k IN range(-224, 225)
              ]) AS p_value
    FROM (SELECT *, atan2(sqrt(df), abs(statistic)) AS edge FROM t_statistics)
)
