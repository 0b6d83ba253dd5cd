-- Plan types of typed customer rows outside the accepted list.
SELECT plan_type, count(*) AS rows FROM customers WHERE plan_type IS NOT NULL AND plan_type NOT IN ('Prepago', 'Pospago', 'Control') GROUP BY plan_type
