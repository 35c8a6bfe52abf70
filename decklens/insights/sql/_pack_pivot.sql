PIVOT (
    SELECT pack, total, win_rate AS overall_win_rate, 'a' || ascension_level AS heading, rate
    FROM _pack_wins JOIN _pack_level_rates USING (pack)
)
ON heading IN (
    'a20', 'a19', 'a18', 'a17', 'a16', 'a15', 'a14', 'a13', 'a12', 'a11', 'a10',
    'a9', 'a8', 'a7', 'a6', 'a5', 'a4', 'a3', 'a2', 'a1', 'a0'
)
USING max(rate)
