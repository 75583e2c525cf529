SELECT * FROM allergies WHERE code_system = 'RxNorm'
