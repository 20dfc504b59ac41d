(
    (sign(sum($1)) * (((abs(sum($1)) * 200)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(30)
    * 0.01
)::DECIMAL(20, 2)
