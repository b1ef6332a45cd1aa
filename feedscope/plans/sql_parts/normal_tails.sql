-- Twice the normal tail beyond z, at most 1, integrated by the exp-sinh rule.
if(z <= 0, 1, sqrt(2 / pi()) * list_sum([
    exp(-((z + exp(sinh(k / 32))) ** 2) / 2) * exp(sinh(k / 32)) * cosh(k / 32) / 32 FOR k IN range(-144, 81)
])) AS p_value
