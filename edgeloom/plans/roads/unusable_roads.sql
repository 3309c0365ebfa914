SELECT *, if(score IS NULL, 'null', 'negative') AS reason FROM roads WHERE score IS NULL OR score < 0
