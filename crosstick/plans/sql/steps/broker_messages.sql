SELECT *, NULL::VARCHAR AS dt FROM broker_bbo
