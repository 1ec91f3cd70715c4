-- Non-official rows with the top-exchange and peer-to-peer flags.
SELECT exchange_rate_name, source_reference, processed_at,
       coalesce(exchange_rate_name IN ('Zorzal', 'Carpincho', 'Hornero', 'Yaguarete', 'Tero', 'Nandu',
                'Coati', 'Pampa Coin', 'Vizcacha', 'Tucan Cash', 'Quirquincho'), false) AS is_top_cripto_exchanges,
       coalesce(contains(exchange_rate_name, 'P2P'), false) AS is_p2p_exchange
FROM rate_history
WHERE source_reference IS DISTINCT FROM 'BCRA'
