-- Brazil's 27 state codes by region.
SELECT region, unnest(string_split(states, ' ')) AS state
FROM (VALUES ('Southeast', 'SP RJ MG ES'),
             ('South', 'PR SC RS'),
             ('Northeast', 'BA CE PE MA PB PI RN AL SE'),
             ('Central-West', 'DF GO MT MS'),
             ('North', 'AM PA AC RO RR AP TO')) regions(region, states)
