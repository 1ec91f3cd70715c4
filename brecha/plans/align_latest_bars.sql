-- Per batch with an anchor bar: the anchor's latest bar and every ticker's close at exactly that bar.
-- A NaN close is recognised by its text form, which also catches NaN bit patterns isnan() misses.
SELECT processed_at, bar_ts, TRBO_BA, TRBO, PTRX_BA, PTRX, ENRG_BA, ENRG
    FROM (SELECT processed_at, bar_ts,
                 max(CASE WHEN ticker = 'TRBO.BA' THEN c END) AS TRBO_BA, max(CASE WHEN ticker = 'TRBO' THEN c END) AS TRBO,
                 max(CASE WHEN ticker = 'PTRX.BA' THEN c END) AS PTRX_BA, max(CASE WHEN ticker = 'PTRX' THEN c END) AS PTRX,
                 max(CASE WHEN ticker = 'ENRG.BA' THEN c END) AS ENRG_BA, max(CASE WHEN ticker = 'ENRG' THEN c END) AS ENRG,
                 bool_or(ticker = 'TRBO.BA') AS has_anchor,
                 row_number() OVER (PARTITION BY processed_at ORDER BY bool_or(ticker = 'TRBO.BA') DESC, bar_ts DESC) AS rn
          FROM (SELECT processed_at, ticker, bar_ts, CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE adj_close END AS c
                FROM price_bars)
          GROUP BY processed_at, bar_ts)
    WHERE has_anchor AND rn = 1
