WITH latest AS (
    SELECT
        topic, message_id,
        doc ->> 'id' AS id,
        arrived_ms // 120000 * 120000 AS start_ms,
        list_transform(
            doc ->> ['supply', 'marketCapUsd', 'priceUsd', 'volumeUsd24Hr'],
            lambda figure: if(
                regexp_full_match(figure, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'),
                figure::DOUBLE, NULL
            )
        ) AS figures
    FROM view_docs
    WHERE json_type(doc, '$.id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY topic, id, start_ms ORDER BY arrived_ms DESC, message_id DESC
    ) = 1
)
SELECT
    id, start_ms,
    supply_view.message_id AS supply_message_id,
    market_view.message_id AS market_message_id,
    supply_view.figures[1] AS supply,
    supply_view.figures[2] AS marketCapUsd,
    market_view.figures[3] AS priceUsd,
    market_view.figures[4] AS volumeUsd24Hr,
    supply_view.figures[1] * market_view.figures[3] AS implied_cap
FROM (SELECT * FROM latest WHERE topic = 'topic2') AS supply_view
FULL JOIN (SELECT * FROM latest WHERE topic = 'topic3') AS market_view USING (id, start_ms)
